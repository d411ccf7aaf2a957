"""Decoded views of mail: encoded-word subjects and readable body text.

Charsets such as Big5 and transfer encodings inside MIME parts are outside what
Spark SQL can decode, so these two views use vectorized pandas UDFs around the
Python standard library. They are per-row helpers: Spark still partitions the
messages and runs the UDFs next to the data, and rows that need no decoding
take a fast path.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.policy
import quopri
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An RFC 2047 encoded word: =?charset?B|Q?data?= (the language suffix *lang is allowed).
_ENCODED_WORD = re.compile(r"=\?([^?\s*]+)(?:\*[^?\s]*)?\?([bBqQ])\?([^?\s]*)\?=")
_BETWEEN_WORDS = re.compile(r"(=\?[^?\s]+\?[bBqQ]\?[^?\s]*\?=)[ \t\r\n]+(?==\?[^?\s]+\?[bBqQ]\?[^?\s]*\?=)")
_FOLD = re.compile(r"\r?\n(?=[ \t])")
_BLANK_LINE = re.compile(rb"(\r?\n\r?\n)")
# An '=' in Q-encoded data that does not start a two-digit hex escape.
_BAD_Q_ESCAPE = re.compile(r"=(?![0-9A-Fa-f]{2})")


def _charset_ok(charset: str) -> bool:
    """Whether the name is that of a text encoding; it may be any string a mail holds."""
    try:
        b"a".decode(charset, errors="replace")
        return True
    except (LookupError, UnicodeError, ValueError):
        return False


def _decode_word(match: re.Match) -> str:
    charset, encoding, data = match.group(1), match.group(2).upper(), match.group(3)
    if not _charset_ok(charset):
        return match.group(0)
    try:
        if encoding == "B":
            padded = data + "=" * (-len(data) % 4)
            raw = base64.b64decode(padded, validate=True)
        else:
            if _BAD_Q_ESCAPE.search(data):
                return match.group(0)
            raw = quopri.decodestring(data.replace("_", " ").encode("ascii"), header=False)
    except (binascii.Error, ValueError, UnicodeEncodeError):
        return match.group(0)
    try:
        return raw.decode(charset, errors="replace")
    except (UnicodeError, ValueError):
        return match.group(0)


def decode_subject_value(value: str | None) -> str | None:
    """Unfold a raw Subject value and decode its encoded words; plain text is unchanged."""
    if value is None:
        return None
    unfolded = _FOLD.sub("", value)
    if "=?" not in unfolded:
        return unfolded
    joined = _BETWEEN_WORDS.sub(r"\1", unfolded)
    return _ENCODED_WORD.sub(_decode_word, joined)


@F.pandas_udf(StringType())
def _decoded_subject_udf(values: pd.Series) -> pd.Series:
    return values.map(decode_subject_value, na_action="ignore")


def decoded_subject(raw_subject: Column | str) -> Column:
    """Readable Unicode subject: continuation lines unfolded, encoded words decoded."""
    c = F.col(raw_subject) if isinstance(raw_subject, str) else raw_subject
    return _decoded_subject_udf(c)


def _leaves(msg: email.message.Message) -> Iterator[email.message.Message]:
    """Parts that are not multipart, in order; attached messages are leaves of their own."""
    if msg.get_content_maintype() != "multipart" or not msg.is_multipart():
        yield msg
        return
    for part in msg.get_payload():
        yield from _leaves(part)


def _without_broken_headers(content: bytes) -> bytes:
    """The message without header lines that have no colon, where the parser would end the headers."""
    head, *rest = _BLANK_LINE.split(content, maxsplit=1)
    if not rest or content.startswith((b"\n", b"\r\n")):  # no headers, or no body
        return content
    lines = head.split(b"\n")
    kept = [line for k, line in enumerate(lines) if b":" in line or line[:1] in b" \t" or not k and line[:5] == b"From "]
    return b"\n".join(kept) + b"".join(rest)


def _first_text_leaf(msg: email.message.Message) -> email.message.Message | None:
    plain = html = None
    for part in _leaves(msg):
        ctype = part.get_content_type() if part.get("Content-Type") else "text/plain"
        if ctype == "text/plain" and plain is None:
            plain = part
            break
        if ctype == "text/html" and html is None:
            html = part
    return plain if plain is not None else html


def _leaf_text(part: email.message.Message) -> str:
    payload = part.get_payload(decode=True)
    if payload is None:
        payload = b""
    charset = part.get_content_charset() or "utf-8"
    if not _charset_ok(charset):
        charset = "utf-8"
    try:
        return payload.decode(charset, errors="replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", errors="replace")


def decode_body_text(content: bytes | None, has_body: bool) -> str | None:
    """Readable body of a raw message: the first text leaf, transfer encoding and charset undone.

    Nested multiparts are descended; text/plain wins over text/html; a message
    that is not multipart is its own leaf when its type is text or absent.
    Parts are decoded with their own charset (UTF-8 when missing or unknown),
    invalid bytes becoming U+FFFD.
    """
    if content is None or not has_body:
        return None
    msg = email.message_from_bytes(_without_broken_headers(bytes(content)), policy=email.policy.compat32)
    if msg.get_content_maintype() != "multipart" or not msg.is_multipart():
        maintype = msg.get_content_maintype() if msg.get("Content-Type") else "text"
        if maintype != "text":
            return None
        return _leaf_text(msg)
    leaf = _first_text_leaf(msg)
    if leaf is None:
        return None
    return _leaf_text(leaf)


@F.pandas_udf(StringType())
def _decoded_body_udf(contents: pd.Series, has_body: pd.Series) -> pd.Series:
    return pd.Series(
        [decode_body_text(c, bool(b)) if c is not None else None for c, b in zip(contents, has_body)],
        index=contents.index,
        dtype=object,
    )


def decoded_body(content: Column | str, has_body_col: Column | str) -> Column:
    """Readable body text of raw message bytes; NULL without a body or a text leaf."""
    c = F.col(content) if isinstance(content, str) else content
    b = F.col(has_body_col) if isinstance(has_body_col, str) else has_body_col
    return _decoded_body_udf(c, b)
