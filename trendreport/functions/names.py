"""Column-name quoting and the text rules that name datasets and sections.

File columns carry spaces, dots, ``<=``, ``>`` and ``%`` (``Rollover Current Year <=5%``), and section keys carry
the dot of a file extension (``home.csv_bar_graph``). An unquoted dot means field access to Spark, so every name that
comes from data or a header goes through :func:`quote` before it reaches ``F.col``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dataset names that would make an output folder point at, or above, the output root.
REFUSED_NAMES = ("", ".", "..")


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a name that may hold dots, spaces or operators."""
    return F.col(quote(name))


def dataset_name(url: Column) -> Column:
    """The last path segment of a file URL once trailing ``/`` are removed, exactly as stored.

    ``hdfs://nn/monitor/home.csv//`` gives ``home.csv``; extension, case, spaces and Unicode are kept.
    """
    trimmed = F.regexp_replace(url, "/+$", "")
    return F.regexp_extract(trimmed, "([^/]*)$", 1)


def python_dataset_name(url: str) -> str:
    """The same rule as :func:`dataset_name` for a path given as a Python string."""
    return url.rstrip("/").rsplit("/", 1)[-1]


def name_ok(name: Column) -> Column:
    """False for the names that cannot be an output folder: empty, ``.`` and ``..``."""
    return ~name.isin(*REFUSED_NAMES)


def readable(file_format: Column) -> Column:
    """An input is refused only when its declared format is exactly ``JSON``; null and any other text pass."""
    return file_format.isNull() | (file_format != F.lit("JSON"))


def trim_slashes(path: Column) -> Column:
    """A folder URL without trailing ``/``."""
    return F.regexp_replace(path, "/+$", "")


def json_text(text: Column) -> Column:
    """A text as a JSON string, in quotes."""
    wrapped = F.to_json(F.array(text))  # ["text"]
    return F.regexp_replace(wrapped, r"(?s)^\[(.*)\]$", "$1")


def json_key_prefix(key: Column) -> Column:
    """``"key":`` with the key escaped as JSON text, ready to precede a JSON value."""
    return F.concat(json_text(key), F.lit(":"))
