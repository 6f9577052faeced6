"""Parse ``NAME=VALUE`` settings into query parameters using the query's type annotations."""

import inspect
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from quayside.errors import JobError


def parse_query_parameters(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse settings into keyword arguments for a query. List values are comma-separated.

    Fields of a dataclass parameter, such as the explorer's filters, are set by name. Setting any field replaces the
    parameter's entire default value.
    """
    parameters = list(inspect.signature(query, eval_str=True).parameters.values())[2:]
    param_specs = {
        param.name: (None, param.annotation)
        for param in parameters
        if not is_dataclass(param.annotation)
    }
    for parent_param in (
        param for param in parameters if is_dataclass(param.annotation)
    ):
        param_specs |= {
            field.name: (parent_param, field.type)
            for field in fields(parent_param.annotation)
        }
    parsed = {None: {}}
    try:
        for setting in settings:
            name, separator, raw_value = setting.partition("=")
            if name not in param_specs or not separator:
                raise JobError(
                    f"{query.__name__} takes NAME=VALUE for these names: {', '.join(param_specs) or 'none'}"
                )
            parent_param, type_hint = param_specs[name]
            parsed.setdefault(parent_param, {})[name] = _parse_value(
                raw_value, type_hint
            )
        return parsed.pop(None) | {
            param.name: param.annotation(**values) for param, values in parsed.items()
        }
    except ValueError as exc:
        raise JobError(f"A parameter of {query.__name__} is not valid: {exc}") from exc


def _parse_value(text: str, type_hint: type) -> object:
    if isinstance(type_hint, UnionType):
        return (
            date.fromisoformat(text)
            if date in get_args(type_hint) and "-" in text
            else _parse_value(text, get_args(type_hint)[0])
        )
    if get_origin(type_hint) in (Collection, Sequence, tuple):
        return tuple(map(get_args(type_hint)[0], filter(None, text.split(","))))
    return type_hint(text)
