"""Column expressions that parse and recode raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounded by optional white space.  'NaN',
# 'Infinity', placeholders such as '[Not Available]' and empty text do not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Pathologic T stage codes and the tumour size they stand for.
T_STAGE_CODES = {
    "T0": 0.0,
    "T1": 0.25,
    "T1a": 0.25,
    "T1b": 0.25,
    "T2": 0.5,
    "T2a": 0.5,
    "T2b": 0.5,
    "T3": 0.75,
    "T4": 1.0,
}

# Lymph-node stage codes reduced to the binary label (any spread is 1).
N_STAGE_CODES = {
    "N0": 0.0,
    "N1": 1.0,
    "N2": 1.0,
    "N3": 1.0,
}


def parse_decimal(text: Column) -> Column:
    """The number written in ``text``, or null when it is not decimal text."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def code_lookup(text: Column, codes: dict[str, float]) -> Column:
    """Exact, case-sensitive lookup of ``text`` in ``codes``; null when absent."""
    expr = None
    for code, value in codes.items():
        expr = F.when(text == code, F.lit(value)) if expr is None else expr.when(text == code, F.lit(value))
    return expr.otherwise(F.lit(None).cast("double"))


# The id field of a gene key: after the first pipe, a signed base-10 integer
# that runs to the next pipe or the end of the key.
GENE_ID_FIELD = r"^[^|]*\|([+-]?[0-9]+)(\||$)"


def gene_id(gene_key: Column) -> Column:
    """Integer gene id of a 'SYMBOL|id' key; null when the key has no pipe,
    the id is empty or not an integer, or it leaves the 32-bit range."""
    return F.regexp_extract(gene_key, GENE_ID_FIELD, 1).try_cast("int")


def patient_of_barcode(barcode: Column, length: int = 12) -> Column:
    """Patient barcode prefix of a sample barcode; null when it is too short."""
    return F.when(F.length(barcode) >= length, F.substring(barcode, 1, length))
