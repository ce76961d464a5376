"""Parsing of notebook-hub log records as native Column expressions.

A raw record carries a ``kubernetes`` text (a printed row such as
``Row(container_image='…', host='…', pod_name='…')``) and a ``log`` line such as
``[I 2023-10-05 10:00:00.123 JupyterHub base:810] User logged in: u7``.

Everything here stays inside whole-stage code generation: no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import split_ws, strip_ws, token_at

POD_KEYS = {"img": "container_image", "hub": "pod_name", "host": "host"}

HEADER_TIME_FORMAT_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def pod_field(kubernetes: Column, key: str) -> Column:
    """First single-quoted value after ``key=`` in the printed pod record.

    The key matches as a plain substring (its first occurrence). The value
    runs to the next quote or to the end of the text. NULL when the text is
    NULL, the key is absent or no quote follows it.
    """
    pattern = key + "=[^']*'([^']*)"
    return F.when(kubernetes.rlike(pattern), F.regexp_extract(kubernetes, pattern, 1))


def pod_metadata(kubernetes: Column) -> dict[str, Column]:
    """``img``, ``hub`` and ``host`` columns from the printed pod record."""
    return {name: pod_field(kubernetes, key) for name, key in POD_KEYS.items()}


def header_fields(line: Column) -> dict[str, Column]:
    """Split a log line into ``head, ts, service, event_type, event_code, message``.

    The header is the text after the first ``[`` up to the next ``]`` (or the
    end of the line). It is valid with at least five white-space tokens, the
    fifth holding ``:``. The message starts ``len(header) + 2`` characters into
    the line and is stripped of white space; when text precedes ``[`` that
    offset is knowingly kept, since stored messages have always been cut this way. Without a
    valid header the five fields are ``''`` and the message is the line as
    is. A NULL line gives five ``''`` and a NULL message.
    """
    header = F.regexp_extract(line, r"^[^\[]*\[([^\]]*)", 1)
    tokens = split_ws(header)
    fifth = token_at(tokens, 4)
    valid = (
        line.contains("[")
        & (F.size(tokens) >= 5)
        & fifth.contains(":")
    )
    valid = F.coalesce(valid, F.lit(False))
    code_parts = F.split(fifth, ":")
    empty = F.lit("")
    return {
        "head": F.when(valid, token_at(tokens, 0)).otherwise(empty),
        "ts": F.when(valid, F.concat_ws(" ", F.slice(tokens, 2, 2))).otherwise(empty),
        "service": F.when(valid, token_at(tokens, 3)).otherwise(empty),
        "event_type": F.when(valid, F.get(code_parts, 0)).otherwise(empty),
        "event_code": F.when(valid, F.get(code_parts, 1)).otherwise(empty),
        "message": F.when(
            valid, strip_ws(line.substr(F.length(header) + 3, F.lit(1 << 30)))
        ).otherwise(line),
    }


def header_timestamp(ts: Column) -> Column:
    """Header time ``yyyy-MM-dd HH:mm:ss.SSS`` as ``timestamp_ntz``; NULL if malformed."""
    return F.when(ts.rlike(HEADER_TIME_FORMAT_RE), ts.try_cast("timestamp_ntz"))
