"""Generate synthetic training examples for use when no labeled data is available.

Random entities are inserted into typical phrases and surrounded by filler words. Because the entities are random, a
model learns context, word shapes and label agreement between repeated mentions.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits, punctuation

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.batches import flat_map_rows
from quayside.llm.pii.graph import GIVEN_NAMES, TITLES, Span
from quayside.llm.quality import STOP_WORDS

# Templates in English, German, French and Spanish. Entities are annotated as <kind:text>.
INTRODUCTION_TEMPLATES = (
    *["{title} <person:{surname}>"] * 6,
    *["{title} <person:{first} {surname}>"] * 3,
    *["<person:{given} {surname}>"] * 6,
    "my name is <person:{first} {surname}>",
    "mein Name ist <person:{first} {surname}>",
    "je m'appelle <person:{first} {surname}>",
    "me llamo <person:{first} {surname}>",
    "Dear <person:{first} {surname}>,",
    "signed by <person:{first} {surname}>",
    "written by <person:{first} {surname}>",
    "contact <person:{first} {surname}>",
    "Name: <person:{first} {surname}>",
    "Regards, <person:{first} {surname}>",
)
MENTION_TEMPLATES = (
    *["<person:{surname}>"] * 4,
    "<person:{surname}>'s",
    "<person:{surname}s>",
    "<person:{SURNAME}>",
)
OTHER_ENTITY_TEMPLATES = (
    *(
        f"<address:{{small}} {{name}} {street_type}>"
        for street_type in ("Street", "Road", "Avenue", "Lane", "Drive")
    ),
    "<address:{small} Rue {name}>",
    "<address:Calle {name} {small}>",
    "<address:Avenida {name} {small}>",
    "<address:{name} Straße {small}>",
    "SSN <account:{ssn}>",
    "passport <account:{letter}{number}>",
    "account number <account:{number}>",
    "IBAN <account:{letter}{letter}{long_number}>",
    *["<account:{long_number}>"] * 3,
    *['{setting} = "<secret:{key}>"'] * 3,
    "{setting}: <secret:{key}>",
    "{setting}=<secret:{key}>",
    "Bearer <secret:{key}>",
)
HARD_NEGATIVE_TEMPLATES = (
    *["{thing}"] * 4,
    "{name}",
    "{name} {thing}",
    "{name} {name},",
    "the {name} {name},",
    "the {thing} {name} {name}",
    "{THING}",
    "{THING}!! {THING}!!",
    *("{thing} " * repeats + "{word}" for repeats in (2, 4, 8, 24)),
    *["{mixed_case}"] * 2,
    *["{word}. {mixed_case}"] * 2,
    "{THING} {name} {thing}",
    "Version {small}.{small}",
    "{part} {small} {name}",
    "in {year}",
    "{small}",
    "order {number}",
    "commit {key}",
    "note: {word}",
    *["{word} {homonym} {word} {other_word}"] * 4,
    "{word} = {small}",
)
SECRET_KEY_NAMES = (
    "token",
    "token",
    "api_key",
    "secret",
    "password",
    "passwd",
    "access_token",
)
SECTION_LABELS = (
    "Chapter",
    "Section",
    "Figure",
    "Table",
    "Page",
    "Kapitel",
    "Chapitre",
    "Capítulo",
)
# In lowercase and without a period, a short title or given name is just as often a unit, abbreviation or common noun.
HOMONYMS = [
    bare
    for word in (*TITLES, *GIVEN_NAMES)
    if len(bare := word.lower().rstrip(".")) <= 4
]
FUNCTION_WORDS = sorted(STOP_WORDS)
ENTITY_PATTERN = re.compile("<([a-z]+):([^>]*)>")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``. The output is deterministic for a given seed range."""
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    seeds_df = spark.range(
        first_seed, first_seed + count, numPartitions=1 + count // 1000
    )
    return flat_map_rows(
        seeds_df, lambda seed: [_generate_example(Random(seed))], schema
    )


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    surname = _generate_word(rng).capitalize()
    distractor = _generate_word(rng).capitalize()
    shared_values = {
        "surname": surname,
        "SURNAME": surname.upper(),
        "thing": distractor,
        "THING": distractor.upper(),
    }
    templates = [
        *rng.choices(OTHER_ENTITY_TEMPLATES, k=2),
        *rng.choices(HARD_NEGATIVE_TEMPLATES, k=rng.randint(0, 3)),
        "{word}",
    ]
    if rng.random() < 0.85:
        templates += rng.choices(MENTION_TEMPLATES, k=rng.randint(0, 3))
        rng.shuffle(templates)
        templates.insert(
            rng.choice((0, 0, len(templates))), rng.choice(INTRODUCTION_TEMPLATES)
        )
    sentences = (
        _generate_sentence(
            rng, template.format(**shared_values, **_generate_template_values(rng))
        )
        for template in templates
    )
    annotated_text = "".join(
        _maybe_lowercase(rng, *pair) for pair in zip(templates, sentences)
    )
    spans, markup_length = [], 0
    for entity in ENTITY_PATTERN.finditer(annotated_text):
        start = entity.start() - markup_length
        spans.append((entity[1], start, start + len(entity[2])))
        markup_length += len(entity[0]) - len(entity[2])
    return ENTITY_PATTERN.sub(r"\2", annotated_text), spans


def _maybe_lowercase(rng: Random, template: str, sentence: str) -> str:
    """Randomly lowercase a sentence, unless capitalization is all that distinguishes its entity from ordinary words."""
    preserve_case = (
        template in OTHER_ENTITY_TEMPLATES
        or "{given}" in template
        or ("{title}" in template and ". <" not in sentence)
    )
    return sentence.lower() if not preserve_case and rng.random() < 0.2 else sentence


def _generate_sentence(rng: Random, phrase: str) -> str:
    words = [
        rng.choice((rng.choice(FUNCTION_WORDS), _generate_word(rng)))
        for _ in range(rng.randint(0, 6))
    ]
    if rng.random() < 0.05:
        words = list(map(rng.choice((str.upper, str.capitalize)), words))
    if rng.random() < 0.15:
        noise = "".join(rng.choices(punctuation.replace("<", " "), k=3))
        words += [noise, _generate_word(rng).capitalize() + noise]
    words.insert(rng.randint(0, len(words)), phrase)
    sentence = " ".join(words)
    return (
        sentence[0].upper()
        + sentence[1:]
        + rng.choice((". ", ". ", ". ", ".\n", "! ", "\n"))
    )


def _generate_template_values(rng: Random) -> dict[str, object]:
    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return {
        "title": rng.choice(TITLES).rstrip(rng.choice((".", "", ""))),
        "given": rng.choice(GIVEN_NAMES),
        "first": rng.choice(
            (rng.choice(GIVEN_NAMES), _generate_word(rng).capitalize())
        ),
        "name": _generate_word(rng).capitalize(),
        "word": _generate_word(rng),
        "other_word": _generate_word(rng),
        "homonym": rng.choice(HOMONYMS),
        "mixed_case": _generate_mixed_case_word(rng),
        "part": rng.choice(SECTION_LABELS),
        "letter": rng.choice(ascii_uppercase),
        "small": generate_string(digits, 1, 3),
        "year": rng.randint(1900, 2030),
        "number": generate_string(digits, 7, 12),
        "long_number": generate_string(digits, 14, 19),
        "ssn": "-".join(
            generate_string(digits, length, length) for length in (3, 2, 4)
        ),
        "setting": rng.choice(SECRET_KEY_NAMES),
        "key": generate_string(
            rng.choice((digits + "abcdef", digits + ascii_letters)), 6, 48
        ),
    }


def _generate_mixed_case_word(rng: Random) -> str:
    """Generate a mixed-case word shaped like PDFs, iPad or GmbH, as a hard negative for secret keys."""
    word = _generate_word(rng)[: rng.randint(3, 8)]
    case_variants = (
        word[:2].upper() + word[2:],
        word[0] + word[1:].capitalize(),
        word[:-1].capitalize() + word[-1].upper(),
    )
    return rng.choice(case_variants)


def _generate_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
