"""A plain-Python, line-by-line statement of the mail view rules, used to check the Spark jobs."""

from __future__ import annotations

import re


def _split(content: bytes):
    text = content.decode("utf-8", "replace")
    lines = text.split("\n")
    end = None
    for i, line in enumerate(lines):
        if i == len(lines) - 1 and line == "":
            break
        if line in ("", "\r"):
            end = i
            break
    headers = lines if end is None else lines[:end]
    body = None if end is None else "\n".join(lines[end + 1:])
    return headers, body


def _header(headers, name):
    for i, line in enumerate(headers):
        if line[: len(name) + 1].lower() == name + ":":
            value = line[len(name) + 1:].lstrip(" \t")
            j = i + 1
            while j < len(headers) and headers[j][:1] in (" ", "\t"):
                value += "\n" + headers[j]
                j += 1
            return value[:-1] if value.endswith("\r") else value
    return None


def _strip(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def _boundary(headers):
    ctype = _header(headers, "content-type")
    if ctype is None or not re.match(r"\s*multipart/", ctype, re.I | re.S):
        return None
    m = re.search(r'\bboundary\s*=\s*(?:"([^"]*)"|([^\s";]+))', ctype, re.I | re.S)
    if not m:
        return None
    return m.group(1) if m.group(1) is not None else m.group(2)


def subject(content: bytes):
    return _header(_split(content)[0], "subject")


def body(content: bytes):
    headers, raw = _split(content)
    b = _boundary(headers)
    if raw is None or not b:
        return raw
    lines = raw.split("\n")
    delim = "--" + b
    starts = [i for i, line in enumerate(lines) if _strip(line) == delim]
    if not starts:
        return raw
    s = starts[0] + 1
    for j in range(s, len(lines)):
        if _strip(lines[j]).startswith(delim):
            return _strip("\n".join(lines[s:j]))
    return "\n".join(lines[s:])


def defects(content: bytes, length: int):
    out = set()
    if length == 0:
        out.add("empty")
    headers, raw = _split(content)
    if length > 0 and raw is None:
        out.add("no_body")
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        out.add("bad_utf8")
    if length > 0 and _header(headers, "subject") is None:
        out.add("no_subject")
    b = _boundary(headers)
    if b:
        closing = "--" + b + "--"
        lines = (raw or "").split("\n")
        if not any((line[:-1] if line.endswith("\r") else line) == closing for line in lines):
            out.add("unclosed_multipart")
    return out
