"""Which of several saved versions of a model is in use.

Versions lie side by side under one folder and are never changed. Putting one into use
adds a small record under ``in_use/<model>``, written aside and then renamed, so readers
find either the version before or the new one, whole, even if the job dies meanwhile.
Earlier versions stay and can be put into use again. Only one job at a time may switch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from textsift.operators.naive_bayes import fs_path, read_settings, write_settings


def _records(spark: SparkSession, models: str, name: str) -> list[str]:
    folder, fs = fs_path(spark, f"{models}/in_use/{name}")
    found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(f for f in found if f.isdigit())


def version_in_use(spark: SparkSession, models: str, name: str) -> str:
    """Folder of the model's version in use: the one last chosen, or ``<models>/<name>`` if none was."""
    records = _records(spark, models, name)
    chosen = read_settings(spark, f"{models}/in_use/{name}/{records[-1]}")["folder"] if records else name
    return f"{models}/{chosen}"


def put_into_use(spark: SparkSession, models: str, name: str, folder: str) -> None:
    """Make ``<models>/<folder>`` the model's version in use."""
    records = _records(spark, models, name)
    number = f"{int(records[-1]) + 1 if records else 1:09d}"
    aside = f"{models}/in_use/{name}/_{number}"
    write_settings(spark, aside, {"folder": folder})
    source, fs = fs_path(spark, aside)
    if not fs.rename(source, fs_path(spark, f"{models}/in_use/{name}/{number}")[0]):
        raise OSError(f"could not put {folder} into use as {name}")
