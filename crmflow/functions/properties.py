"""Business values read from a record's ``properties`` JSON text.

Properties arrive as text with types that drift between exports (numbers as
JSON numbers in some files and as text in others), so every value is read
leniently from a VARIANT parse of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmflow.functions import lenient

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?$"

# Deal stages that end a deal.
CLOSED_STAGES = ("closed_won", "closed_lost")
WON_STAGE = "closed_won"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text(props_variant, key: str) -> Column:
    """Property value as text (numbers as their JSON text); NULL when absent or JSON null."""
    return lenient.as_string(lenient.field(props_variant, key))


def trimmed(props_variant, key: str) -> Column:
    return F.trim(text(props_variant, key))


def non_empty_trimmed(props_variant, key: str) -> Column:
    """Trimmed text, NULL when absent or empty after trimming."""
    t = trimmed(props_variant, key)
    return F.when(t != "", t)


def amount(props_variant, key: str = "amount") -> Column:
    """Amount as double: a JSON number, or text that is a plain decimal after trimming."""
    v = lenient.field(props_variant, key)
    k = lenient.kind(v)
    is_number = k.startswith("DECIMAL") | k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
    as_text = F.trim(F.try_variant_get(v, "$", "string"))
    from_text = F.when((k == "STRING") & as_text.rlike(PLAIN_DECIMAL_PATTERN), as_text.try_cast("double"))
    return F.when(is_number, F.try_variant_get(v, "$", "double")).otherwise(from_text)


def stage(props_variant) -> Column:
    """Deal stage text, trimmed; NULL when absent or empty."""
    return non_empty_trimmed(props_variant, "deal_stage")


def is_open_stage(stage_col) -> Column:
    """Open unless the stage is closed won or lost; a NULL stage counts as open."""
    s = _c(stage_col)
    return s.isNull() | ~s.isin(*CLOSED_STAGES)


def email_domain(email) -> Column:
    """Text after the last '@' of an email, trimmed and lower-cased; NULL when none."""
    e = _c(email)
    d = F.lower(F.trim(F.substring_index(e, "@", -1)))
    return F.when(F.instr(e, "@") > 0, F.when(d != "", d))


def web_domain(domain) -> Column:
    """Company web domain trimmed, lower-cased, one leading 'www.' removed; NULL when empty."""
    d = F.regexp_replace(F.lower(F.trim(_c(domain))), r"^www\.", "")
    return F.when(d != "", d)


def valid_day_text(col) -> Column:
    """A 'YYYY-MM-DD' text that is a real calendar date, as DATE; NULL otherwise."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
