"""Text cleanup and tokenization as JVM-side column expressions.

The same expressions prepare text for training and for scoring, and their
settings (the patterns below) are saved with every model, so a model always
sees text prepared the way it was trained on.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Runs of characters that are neither letters nor numbers (Unicode categories L and N).
NON_WORD_RUN = r"[^\p{L}\p{N}]+"

# A term: one Han character (a letter or number of Han script), a run of other
# letters, or a run of numbers. Han-script symbols such as radicals separate
# terms like any other non-letter, so normalizing first never changes the terms.
TOKEN_PATTERN = r"[\p{IsHan}&&[\p{L}\p{N}]]|[\p{L}&&[^\p{IsHan}]]+|\p{N}+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize(text: Column | str) -> Column:
    """Clean one-line lower-case text: NULL becomes '', every non-letter, non-number run one space, trimmed.

    Idempotent, and never NULL, so no row is lost downstream.
    """
    lowered = F.lower(F.coalesce(_c(text), F.lit("")))
    return F.trim(F.regexp_replace(lowered, NON_WORD_RUN, " "))


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Ordered terms of the lower-cased text, repeats kept; NULL or '' gives an empty array."""
    lowered = F.lower(F.coalesce(_c(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))


def tokens_to_text(tokens: Column | str) -> Column:
    """Terms joined by one space; no terms give ''."""
    return F.coalesce(F.array_join(_c(tokens), " "), F.lit(""))


# Elements whose content is not text, and comments.
_SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
_STYLE = r"(?is)<style\b[^>]*>.*?</style\s*>"
_COMMENT = r"(?s)<!--.*?-->"
_TAG = r"(?s)</?[A-Za-z!?][^>]*>"

# Named entities decoded by html_to_text, with their characters; &amp; is decoded last.
NAMED_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&middot;": "·",
    "&copy;": "©",
}


def html_to_text(html: Column | str) -> Column:
    """Readable text of HTML markup.

    Scripts, styles and comments are removed with their content, so a comment
    within a word leaves the word whole; every other tag becomes a space, common and numeric entities are decoded (``&amp;``
    last, so ``&amp;lt;`` reads ``&lt;``), and white space runs collapse to one
    space. Text without markup is only whitespace-collapsed.
    """
    t = _c(html)
    for removed in (_SCRIPT, _STYLE, _COMMENT):
        t = F.regexp_replace(t, removed, "")
    t = F.regexp_replace(t, _TAG, " ")
    for entity, char in NAMED_ENTITIES.items():
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = _decode_numeric_entities(t)
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def _decode_numeric_entities(t: Column) -> Column:
    """Replace &#N; and &#xH; with their characters, inside the JVM.

    The text is split just before each numeric entity, so every piece but the
    first starts with one; that leading entity is swapped for its character.
    """
    pieces = F.split(t, r"(?=&#[xX]?[0-9A-Fa-f]+;)")
    dec = r"^&#0*([0-9]{1,7});"
    hexa = r"^&#[xX]0*([0-9A-Fa-f]{1,6});"

    def piece(p: Column) -> Column:
        return (
            F.when(
                p.rlike(dec),
                F.concat(
                    _code_point_to_string(F.regexp_extract(p, dec, 1).cast("long")),
                    F.regexp_replace(p, dec, ""),
                ),
            )
            .when(
                p.rlike(hexa),
                F.concat(
                    _code_point_to_string(F.conv(F.regexp_extract(p, hexa, 1), 16, 10).cast("long")),
                    F.regexp_replace(p, hexa, ""),
                ),
            )
            .otherwise(p)
        )

    return F.array_join(F.transform(pieces, piece), "")


def _code_point_to_string(cp: Column) -> Column:
    """The character with code point cp, or U+FFFD for values outside Unicode or surrogates."""
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    safe = F.when(valid, cp).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def tokenize_with(segmenter, text: Column | str, lower: bool = True) -> Column:
    """Terms from a caller's segmenter (a function from a string to a list of strings).

    The function runs in a vectorized pandas UDF on whole Arrow batches; NULL
    text gives an empty list.
    """
    @F.pandas_udf(ArrayType(StringType()))
    def segment(texts: pd.Series) -> pd.Series:
        prepared = texts.fillna("")
        if lower:
            prepared = prepared.str.lower()
        return prepared.map(lambda t: list(segmenter(t)))

    return segment(_c(text))
