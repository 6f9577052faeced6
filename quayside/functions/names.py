"""Column expressions for cleaning, matching and classifying importer names."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper, when

# Legal suffixes and entity keywords that identify a company in an uppercase name.
COMPANY_PATTERN = (
    r"(^|\s)(S\.?\s?A\.?(\s?U\.?)?|S\.?\s?R\.?\s?L\.?|S\.?\s?A\.?\s?S\.?|S\.?\s?C\.?\s?A\.?)$"
    r"|(^|\s)(SACI|SAIC|SACIF|SAICF|SACIFIA|SAICA|SAICYF|SRL|SA|SAU|SAS)\b"
    r"|SOCIEDAD|COOPERATIVA|ASOCIACION|FUNDACION|MUTUAL|LTDA|\bINC\.?$|\bLLC\b|\bCORP|\bLIMITED\b|\bGMBH\b"
)
CORRUPTED_ENYE_PATTERN = r"\?(?<=[A-Za-z]\?)(?=[A-Za-z])"


def normalize_name(name: Column | str = "nombre_importador") -> Column:
    """Trim the name and convert it to uppercase."""
    return upper(trim(name))


def repair_enye(name: Column) -> Column:
    """Restore the ``Ñ`` that the reports print as ``?``. Names without a ``?`` skip the regex."""
    repaired = regexp_replace(name, CORRUPTED_ENYE_PATTERN, "Ñ")
    return when(name.contains("?"), repaired).otherwise(name)


def is_company(name: Column | str = "nombre_importador") -> Column:
    """Check whether the name contains a legal suffix or entity keyword. Returns null for a null name.

    Word boundaries around accented letters differ between Java versions, so non-ASCII characters are masked first.
    ``$`` is replaced with a strict end-of-input anchor because Java also matches it before a trailing newline.
    """
    ascii_only = regexp_replace(normalize_name(name), r"[^\p{ASCII}]", "#")
    return ascii_only.rlike(COMPANY_PATTERN.replace("$", r"\z"))


def match_form(name: Column | str) -> Column:
    """Normalize a name to an uppercase alphanumeric key for matching spelling variants."""
    return regexp_replace(translate(upper(name), "?", "Ñ"), r"[^\p{L}\p{Nd}]", "")
