"""Versioned model tables.

A model is a set of named parts (small DataFrames) plus a JSON metadata row,
stored under ``{root}/{name}/v{version}``. Parts are written first and the
metadata file last, so a version exists only once it is complete; readers
ignore versions without metadata. Writing a version again replaces it, which
makes retries of the same batch harmless.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import work_path
from murmuration.sources import fs

META = "_model.json"
GENERATION = "_generation"


ROOT_SETTING = "spark.murmuration.models.dir"


def default_root(spark: SparkSession) -> str:
    """Where models live from one application to the next.

    The setting ``spark.murmuration.models.dir`` if given, else a fixed folder
    under ``spark.checkpoint.dir``; without either, the session's own folder.
    """
    own, shared = spark.conf.get(ROOT_SETTING, None), spark.conf.get("spark.checkpoint.dir", None)
    if own or shared:
        return own or f"{shared.rstrip('/')}/murmuration-models"
    return work_path(spark, "models")


def _generation(spark: SparkSession, root: str, name: str) -> int:
    """How often the model was reset."""
    path = f"{root.rstrip('/')}/{name}/{GENERATION}"
    return int(fs.read_text(spark, path)) if fs.exists(spark, path) else 0


def reset(spark: SparkSession, root: str, name: str) -> None:
    """Start the model anew: versions committed so far no longer count (their files stay)."""
    fs.write_text(spark, f"{root.rstrip('/')}/{name}/{GENERATION}", str(_generation(spark, root, name) + 1))


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v{version:08d}"


def _newest_first(spark: SparkSession, root: str, name: str) -> Iterator[int]:
    """Committed versions, looked up one at a time: the latest costs the same however many there are."""
    generation = _generation(spark, root, name)
    entries = [int(e[1:]) for e in fs.list_names(spark, f"{root.rstrip('/')}/{name}") if e.startswith("v") and e[1:].isdigit()]
    for v in sorted(entries, reverse=True):
        if fs.exists(spark, f"{version_path(root, name, v)}/{META}"):
            if not generation or read_meta(spark, root, name, v).get("generation", 0) == generation:
                yield v


def committed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    return sorted(_newest_first(spark, root, name))


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    return next(_newest_first(spark, root, name), None)


def _committed(name: str, version: int, parts: dict, meta: dict, generation: int) -> str:
    own = {"name": name, "version": version, "parts": sorted(parts), "generation": generation}
    return json.dumps({**meta, **own})


def save(spark: SparkSession, root: str, name: str, version: int, parts: dict[str, DataFrame], meta: dict) -> str:
    """Write the parts of one version, then commit it by writing its metadata."""
    path = version_path(root, name, version)
    for part, df in parts.items():
        df.write.mode("overwrite").parquet(f"{path}/{part}")
    fs.write_text(spark, f"{path}/{META}", _committed(name, version, parts, meta, _generation(spark, root, name)))
    return path


def parquet_bytes(frame: pd.DataFrame, schema: pa.Schema | None = None) -> bytes:
    """A model-sized table as the content of one Parquet file."""
    buf = io.BytesIO()
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), buf)
    return buf.getvalue()


def save_frames(spark: SparkSession, root: str, name: str, version: int, parts: dict[str, pd.DataFrame], meta: dict,
                schemas: dict[str, pa.Schema] | None = None) -> str:
    """Commit a version whose parts are model-sized tables already held by the driver.

    Each part becomes one Parquet file written through Hadoop's FileSystem,
    so a commit costs no Spark job; readers see the same layout as ``save``.
    """
    path = version_path(root, name, version)
    for part, pdf in parts.items():
        fs.write_bytes(spark, f"{path}/{part}/part-00000.parquet", parquet_bytes(pdf, (schemas or {}).get(part)))
    fs.write_text(spark, f"{path}/{META}", _committed(name, version, parts, meta, _generation(spark, root, name)))
    return path


def save_changes(spark: SparkSession, root: str, name: str, versions: list[int], parts: dict[str, DataFrame], meta: dict,
                 own: dict[int, dict] | None = None) -> None:
    """Commit several versions in order, each stored as what it adds to the one before.

    The last column of a part holds amounts; rows equal in the columns before it
    add up. ``version`` tells which version a row belongs to. Reading a version
    sums the rows up to it, so each batch is written once, whatever follows.
    ``own`` adds metadata of single versions; a ``scale`` there multiplies the sums.
    """
    generation = _generation(spark, root, name)
    base = f"{root.rstrip('/')}/{name}/changes-{generation}"
    for part, df in parts.items():
        df.repartition("version").write.mode("overwrite").partitionBy("version").parquet(f"{base}/{part}")
    for version in sorted(versions):
        text = _committed(name, version, parts, {**meta, **(own or {}).get(version, {}), "changes": base}, generation)
        fs.write_text(spark, f"{version_path(root, name, version)}/{META}", text)


def _summed(changes: DataFrame, version: int, scale: float | None) -> DataFrame:
    *keys, amount = [c for c in changes.columns if c != "version"]
    total = F.sum(amount) if scale is None else F.sum(amount) * scale
    return changes.where(F.col("version") <= version).groupBy(*keys).agg(total.alias(amount))


def read_meta(spark: SparkSession, root: str, name: str, version: int) -> dict:
    return json.loads(fs.read_text(spark, f"{version_path(root, name, version)}/{META}"))


def load(spark: SparkSession, root: str, name: str, version: int | None = None) -> tuple[dict[str, DataFrame], dict]:
    """Parts and metadata of a committed version (the latest by default)."""
    if version is None:
        version = latest_version(spark, root, name)
        if version is None:
            raise FileNotFoundError(f"no committed version of model {name!r} under {root}")
    path = version_path(root, name, version)
    meta = json.loads(fs.read_text(spark, f"{path}/{META}"))
    if "changes" in meta:
        return {p: _summed(spark.read.parquet(f"{meta['changes']}/{p}"), version, meta.get("scale")) for p in meta["parts"]}, meta
    parts = {p: spark.read.parquet(f"{path}/{p}") for p in meta["parts"]}
    return parts, meta


def next_version(spark: SparkSession, root: str, name: str) -> int:
    v = latest_version(spark, root, name)
    return 1 if v is None else v + 1
