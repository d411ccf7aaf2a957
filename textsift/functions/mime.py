"""Column expressions that cut a raw message into its header block, subject and body.

Everything here is a JVM-side expression (``instr``, ``substr`` and Java regular
expressions), so extraction runs inside whole-stage codegen and never ships
message bytes to Python. Bodies are located with plain substring search; only
the (short) header block is scanned line by line with regular expressions.

Conventions shared by all views of a message:

* content is read as UTF-8, invalid bytes becoming U+FFFD;
* the headers end at the first empty line, a line that is empty after dropping
  one trailing CR; without such a line all content is headers and there is no
  body;
* header names match in any case, and a header's value runs over its
  continuation lines (lines starting with a space or a tab).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NONE = 2**62


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(content: Column | str) -> Column:
    """Message bytes read as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_c(content).cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(_c(content).cast("string"))


def _smallest_found(*positions: Column) -> Column:
    """Smallest positive position, or 0 when none was found."""
    m = F.least(*[F.when(p > 0, p).otherwise(F.lit(_NONE)) for p in positions])
    return F.when(m == F.lit(_NONE), F.lit(0)).otherwise(m)


def with_parts(df: DataFrame, content: str = "content", bytes_input: bool = True) -> DataFrame:
    """Add ``_text``, ``_headers``, ``_body`` (raw, NULL without an empty line) and ``_has_body``.

    The steps are separate projections so that each intermediate value is
    computed once per row (Catalyst keeps a projection apart rather than
    inlining an expensive expression into several consumers).

    Candidates for the empty line are one at the very start, ``\\n\\n``,
    ``\\n\\r\\n`` and a final line holding a lone CR; the earliest one wins.
    """
    text = utf8_text(content) if bytes_input else F.col(content)
    df = df.withColumn("_text", text)
    t = F.col("_text")
    df = df.withColumn("_lf", F.instr(t, "\n\n")).withColumn("_crlf", F.instr(t, "\n\r\n")).withColumn(
        "_n", F.length(t)
    )
    lf, crlf, n = F.col("_lf"), F.col("_crlf"), F.col("_n")
    at_start = t.startswith("\n") | t.startswith("\r\n") | (t == F.lit("\r"))
    tail_cr = t.endswith("\n\r")
    # Position of the line break before the empty line (inner cases only).
    brk = _smallest_found(F.when(lf > 0, lf), F.when(crlf > 0, crlf), F.when(tail_cr, n - 1))
    df = df.withColumn(
        "_body_start",
        F.when(t.startswith("\n"), F.lit(2))
        .when(t.startswith("\r\n"), F.lit(3))
        .when(t == F.lit("\r"), F.lit(2))
        .when((brk > 0) & (brk == lf), lf + 2)
        .when((brk > 0) & (brk == crlf), crlf + 3)
        .when(brk > 0, n + 1)
        .otherwise(F.lit(0)),
    ).withColumn(
        "_header_len",
        F.when(at_start, F.lit(0)).when(brk > 0, brk - 1).otherwise(n),
    )
    bs, hl = F.col("_body_start"), F.col("_header_len")
    df = df.select(
        *[c for c in df.columns if c not in ("_lf", "_crlf", "_n", "_body_start", "_header_len")],
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(hl <= 0, F.lit(""))
        .otherwise(t.substr(F.lit(1), hl))
        .alias("_headers"),
        F.when(bs > 0, F.substr(t, bs)).otherwise(F.lit(None).cast("string")).alias("_body"),
        (bs > 0).alias("_has_body"),
    )
    return df


def has_body(text: Column | str) -> Column:
    """True when an empty line ends the headers.

    Pass validated text (``utf8_text``): on raw bytes an invalid lead byte can
    swallow the line break that follows it.
    """
    t = _c(text)
    return (
        t.startswith("\n")
        | t.startswith("\r\n")
        | (t == F.lit("\r"))
        | (F.instr(t, "\n\n") > 0)
        | (F.instr(t, "\n\r\n") > 0)
        | t.endswith("\n\r")
    )


# A header line named Subject, its value and its continuation lines. (?d) makes
# \n the only line terminator, so a CR stays part of the line it ends. Possessive
# quantifiers keep headers of any number of lines off the stack.
_SUBJECT_LINE = r"(?dim)^subject:"
_SUBJECT_VALUE = r"(?dim)^subject:[ \t]*+(.*+(?:\n[ \t].*+)*+)"
_CONTENT_TYPE_LINE = r"(?dim)^content-type:"
_CONTENT_TYPE_VALUE = r"(?dim)^content-type:[ \t]*+(.*+(?:\n[ \t].*+)*+)"
_BOUNDARY = r'(?is)\bboundary\s*=\s*(?:"([^"]*)"|([^\s";]+))'


def _drop_one_trailing_cr(value: Column) -> Column:
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def header_value(headers: Column | str, line_pattern: str, value_pattern: str) -> Column:
    h = _c(headers)
    value = F.regexp_extract(h, value_pattern, 1)
    return F.when(h.rlike(line_pattern), _drop_one_trailing_cr(value)).otherwise(F.lit(None).cast("string"))


def subject(headers: Column | str) -> Column:
    """Value of the first Subject header as written, continuation lines and their breaks kept.

    Encoded words stay encoded; one trailing CR is dropped; NULL when there is no
    Subject header and '' when its value is empty.
    """
    return header_value(headers, _SUBJECT_LINE, _SUBJECT_VALUE)


def content_type(headers: Column | str) -> Column:
    """Value of the first Content-Type header, continuation lines included."""
    return header_value(headers, _CONTENT_TYPE_LINE, _CONTENT_TYPE_VALUE)


# A text type whose charset is missing or UTF-8.
_UTF8_TEXT_TYPE = r'(?is)^text/[\w.+-]+\s*(;(?!.*charset).*|;\s*charset\s*=\s*"?utf-8"?\s*)?$'
_TRANSFER_ENCODING_LINE = r"(?im)^content-transfer-encoding:"
_LONE_CR = r"\r(?!\n|\z)"


def is_plain_text(headers: Column | str) -> Column:
    """True when the body is readable text as it stands: UTF-8, without parts or a transfer encoding."""
    h, ctype = _c(headers), content_type(headers)
    readable = ctype.isNull() | ctype.rlike(_UTF8_TEXT_TYPE)
    return readable & ~h.rlike(_TRANSFER_ENCODING_LINE) & ~h.rlike(_LONE_CR)


def multipart_boundary(headers: Column | str) -> Column:
    """Boundary of a multipart top-level Content-Type, or NULL."""
    return boundary_of(content_type(headers))


def boundary_of(ctype: Column | str) -> Column:
    """Boundary parameter of a Content-Type value when the type is multipart, else NULL."""
    ctype = _c(ctype)
    quoted = F.regexp_extract(ctype, _BOUNDARY, 1)
    bare = F.regexp_extract(ctype, _BOUNDARY, 2)
    boundary = F.when(quoted != "", quoted).otherwise(bare)
    is_multi = ctype.rlike(r"(?is)^\s*multipart/")
    return F.when(is_multi & (boundary != ""), boundary).otherwise(F.lit(None).cast("string"))


def _quoted(text: Column) -> Column:
    r"""Regex literal for text: \Q...\E, with any \E inside made safe."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def first_part(body: Column | str, boundary: Column | str) -> Column:
    """First part of a multipart body, with its own part headers.

    The part is the text after the first line equal to ``--boundary`` up to the
    line break (LF or CR LF) before the next line starting with ``--boundary``, or
    to the end of the body when none follows. Lines are compared without a trailing CR. A
    body with no opening delimiter line is returned whole.
    """
    b = _c(body)
    delim = _quoted(F.concat(F.lit("--"), _c(boundary)))
    pattern = F.concat(
        F.lit(r"(?s)(?:\A|\n)"), delim, F.lit(r"\r?(?:\n(.*?))?(?:\r?\n"), delim, F.lit(r"|\z)")
    )
    found = F.call_function("regexp_like", b, pattern)
    return F.when(found, F.call_function("regexp_extract", b, pattern, F.lit(1))).otherwise(b)


def with_views(df: DataFrame, content: str = "content", keep_parts: bool = False) -> DataFrame:
    """Add ``subject`` and ``body`` of raw message bytes (see the module notes).

    The first part of a multipart body is found with substring search on
    staged columns: the first line starting with ``--boundary`` and, when that
    line is exactly the delimiter, the next such line. Only when the first
    such line is something else (a closing or longer line) does the row fall
    back to the regular expression of ``first_part``, which must be compiled
    per row because every message has its own boundary.
    """
    parts = with_parts(df, content)
    parts = parts.withColumn("_ctype", content_type("_headers")).withColumn("_boundary", boundary_of("_ctype"))
    b, raw = F.col("_boundary"), F.col("_body")
    multipart = b.isNotNull() & raw.isNotNull()
    delim = F.concat(F.lit("--"), b)
    parts = parts.withColumn("_s", F.when(multipart, F.concat(F.lit("\n"), raw))).withColumn(
        "_marker", F.concat(F.lit("\n"), delim)
    )
    s, marker = F.col("_s"), F.col("_marker")
    parts = parts.withColumn(
        "_open", F.when(multipart, F.call_function("locate", marker, s, F.lit(1))).otherwise(F.lit(0))
    ).withColumn("_dlen", F.length(delim))
    opened, dlen = F.col("_open"), F.col("_dlen")
    parts = parts.withColumn("_after", F.when(opened > 0, F.substr(s, opened + dlen + 1, F.lit(2))))
    after = F.col("_after")
    parts = parts.withColumn(
        "_start",
        # -1: the delimiter is the last line (empty part); NULL: not an exact delimiter line.
        F.when((after == "") | (after == "\r"), F.lit(-1))
        .when(after.startswith("\n"), opened + dlen + 2)
        .when(after == "\r\n", opened + dlen + 3),
    )
    start = F.col("_start")
    parts = parts.withColumn(
        "_close", F.when(start > 0, F.call_function("locate", marker, s, start - 1)).otherwise(F.lit(0))
    )
    close = F.col("_close")
    body = (
        F.when(~multipart | (opened == 0), raw)
        .when(start == -1, F.lit(""))
        .when(start.isNull(), first_part(raw, b))
        .when(close > 0, _drop_one_trailing_cr(F.substr(s, start, F.greatest(close - start, F.lit(0)))))
        .otherwise(F.substr(s, start))
    )
    out = parts.withColumn("subject", subject("_headers")).withColumn("body", body)
    helpers = ["_s", "_marker", "_open", "_dlen", "_after", "_start", "_close"]
    out = out.drop(*helpers)
    if not keep_parts:
        out = out.drop("_text", "_headers", "_body", "_has_body", "_ctype", "_boundary")
    return out


def combine(subject_col: Column | str, body_col: Column | str, sep: str = " ") -> Column:
    """Subject, separator, body; a NULL side is skipped with its separator; both NULL give ''."""
    return F.concat_ws(sep, _c(subject_col), _c(body_col))


def has_header_flag(headers: Column | str, name: str, value: str) -> Column:
    """True when a header line named ``name`` (any case) holds ``value`` (any case, blanks ignored)."""
    pattern = r"(?dim)^" + name + r":[ \t]*" + value + r"[ \t]*\r?$"
    return _c(headers).rlike(pattern)
