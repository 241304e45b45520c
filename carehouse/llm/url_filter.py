"""URL allowlists and blocklists, stored as sorted arrays of 64-bit xxhash keys.

Each executor downloads the shard files once and its workers memory-map them. A list with millions
of rules therefore needs no heap space or load time, and pages are classified without a shuffle.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from carehouse.llm.rows import ascii_lower, unused_column_name, text_or_empty
from carehouse.llm.workers import resolve_filesystem, ship_package
from carehouse.sources.folders import Folder, materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_list(
    rules_df: DataFrame, location: str, rules_per_shard: int = 2_000_000
) -> None:
    """Write rules with the columns `host`, `path` and `verdict` to a new location.

    Hosts are lowercased. A path must start with a slash, or be null or empty to match every path.
    Rules without a host or verdict are ignored, and block wins if a rule has both verdicts. Each
    task sorts and writes one shard; a manifest of the completed shards is written last.
    """
    spark = rules_df.sparkSession
    ship_package(spark)
    folder = Folder(spark, location)
    folder.create()
    output_path = folder.path

    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    is_valid = verdict.isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike(r"^(/|\z)")
    error = raise_error(concat_ws(" ", lit("malformed rule:"), verdict, host, path))
    deduped_df = materialize(
        rules_df.filter((host != "") & verdict.isNotNull())
        .groupBy(
            when(is_valid, concat(host, path)).otherwise(error).alias("rule"),
            array(_host_depth(host), length(path)).alias("shape"),
        )
        .agg(bool_or(verdict == BLOCK).alias("blocks"))
    )
    num_shards = max(math.ceil(deduped_df.count() / rules_per_shard), 1)

    def write_shard(shard: pa.Table) -> pa.Table:
        table = shard.select(["key", "rule", "blocks"]).sort_by("key").combine_chunks()
        filename = f"rules-{uuid.uuid4().hex}.arrow"
        filesystem, root = resolve_filesystem(output_path)
        with filesystem.open_output_stream(f"{root}/{filename}") as sink:
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
        return pa.table(
            {"shard": shard["shard"][:1], "file": [filename], "bytes": [table.nbytes]}
        )

    deduped_df.select("shape").distinct().write.parquet(f"{output_path}/shapes")
    (
        deduped_df.withColumn("key", xxhash64("rule"))
        .withColumn("shard", pmod("key", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, file string, bytes long")
        .withColumn("shards", lit(num_shards))
        .write.parquet(f"{output_path}/manifest")
    )


def classify_urls(
    pages_df: DataFrame,
    rule_list_path: str,
    url_column: str = "url",
    default: str = ALLOW,
    max_list_bytes: int = 16 * 2**30,
) -> DataFrame:
    """Add the columns `host`, `path`, `rule` (the best match, or null) and `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host. Unmatched rows get the `default` verdict.
    Raises ValueError if the list exceeds `max_list_bytes`, its disk budget on each executor.

    The host follows the first `://` and is lowercased; the path ends before `?` or `#`. A null URL,
    or one without `://`, has an empty host and path and matches no rule. Duplicate rows are kept.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    location = Folder(spark, rule_list_path).path
    manifest = spark.read.parquet(f"{location}/manifest").collect()
    if sum(shard.bytes for shard in manifest) > max_list_bytes:
        raise ValueError(
            f"the rules in {location} take more than {max_list_bytes} bytes"
        )
    for shard in manifest:
        spark.sparkContext.addFile(f"{location}/{shard.file}")
    shard_files = {shard.shard: shard.file for shard in manifest}
    num_shards = manifest[0].shards if manifest else 1

    def match_rules(candidates: pa.Array) -> pa.Array:
        shards = {
            i: memory_map_shard(SparkFiles.get(name)) for i, name in shard_files.items()
        }
        return select_best_rules(candidates, shards, num_shards)

    shapes = sorted(
        (row.shape for row in spark.read.parquet(f"{location}/shapes").collect())
    )
    best = arrow_udf(match_rules, "rule string, blocks boolean")(
        _candidate_rules(shapes[::-1])
    )
    url = text_or_empty(url_column)
    match_column = unused_column_name(pages_df, "found")
    blocked = col(f"{match_column}.blocks")
    return (
        pages_df.withColumns(
            {
                "host": ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
                "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
            }
        )
        .withColumn(match_column, best)
        .withColumn("rule", col(f"{match_column}.rule"))
        .withColumn(
            "verdict", when(blocked, BLOCK).when(~blocked, ALLOW).otherwise(default)
        )
        .drop(match_column)
    )


def memory_map_shard(path: str) -> pa.RecordBatch:
    """Memory-map a shard file and return its columns as zero-copy views."""
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def find_rules(shard: pa.RecordBatch, keys: np.ndarray, rules: pa.Array) -> np.ndarray:
    """Return each rule's index in the shard, or -1 if it is absent.

    Matching keys are verified against the stored rule string to handle hash collisions.
    """
    shard_keys = shard["key"].to_numpy()
    indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    pos = np.searchsorted(shard_keys, keys)
    while (
        hit := (pos < len(shard_keys))
        & (shard_keys.take(pos, mode="clip") == keys[pending])
    ).any():
        pending, pos = pending[hit], pos[hit]
        is_match = pc.equal(shard["rule"].take(pos), rules.take(pending)).to_numpy(
            zero_copy_only=False
        )
        indices[pending[is_match]] = pos[is_match]
        pending = pending[~is_match]
        pos = pos[~is_match] + 1
    return indices


def select_best_rules(
    candidates: pa.Array, shards: Mapping[int, pa.RecordBatch], num_shards: int
) -> pa.Array:
    """Return the longest stored rule from each list of (key, rule) candidates.

    Ties go to the first candidate in the list.
    """
    keys, rules = candidates.flatten().flatten()
    keys = keys.to_numpy()
    is_match = np.zeros(len(keys), bool)
    blocked = np.zeros(len(keys), bool)
    shard_ids = keys % num_shards
    for shard_id, shard in shards.items():
        indices = np.flatnonzero(shard_ids == shard_id)
        positions = find_rules(shard, keys[indices], rules.take(indices))
        indices = indices[positions >= 0]
        positions = positions[positions >= 0]
        is_match[indices] = True
        blocked[indices] = (
            shard["blocks"].take(positions).to_numpy(zero_copy_only=False)
        )

    matches = np.flatnonzero(is_match)
    lengths = pc.utf8_length(rules.take(matches)).to_numpy()
    matches = matches[np.argsort(-lengths, kind="stable")]
    parent_rows = candidates.value_parent_indices().to_numpy()
    matched_rows, first_match = np.unique(parent_rows[matches], return_index=True)
    best_per_row = np.full(len(candidates), -1)
    best_per_row[matched_rows] = matches[first_match]
    best_indices = pa.array(best_per_row, mask=best_per_row < 0)
    return pa.StructArray.from_arrays(
        [rules.take(best_indices), pa.array(blocked).take(best_indices)],
        ["rule", "blocks"],
    )


def _host_depth(host: Column) -> Column:
    return size(split(host, r"\."))


def _candidate_rules(shapes: list[list[int]]) -> Column:
    """Build a row's candidate rules, one per applicable (host depth, path length) in `shapes`."""
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        from_json(lit(json.dumps(shapes)), "array<array<int>>"),
        lambda shape: (shape[1] <= length(path)) & (shape[0] <= _host_depth(host)),
    )
    rules = transform(
        applicable_shapes,
        lambda shape: concat(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        ),
    )
    return transform(
        rules, lambda rule: struct(xxhash64(rule).alias("key"), rule.alias("rule"))
    )
