"""Detect the license of each repository file from its own notice or the nearest license file.

File contents are scanned once without a shuffle, and only texts with a license keyword leave the
JVM. License inheritance is resolved from paths alone, once per directory rather than per file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    nvl,
    split,
    struct,
    try_element_at,
    when,
)

from tidetable.llm.license_matching import LICENSE_KEYWORD_PATTERN, NoticeMatcher
from tidetable.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tidetable.llm.lookups import lookup_join
from tidetable.llm.tasks import add_columns
from tidetable.scratch import materialize

MIN_SIMILARITY = 0.6
# SPDX value for a license that is present but could not be identified.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]*|[.]lesser|[.]lib)?([.]\d+)*([.](md|txt|rst))?$"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``repo``, ``path`` and the detected license for each file.

    The input must have ``doc_id``, ``repo``, ``path`` and ``text`` columns. In the output,
    ``license`` is a key of ``templates``, ``similarity`` is the match's cosine similarity, and
    ``license_path`` is the file containing the matched notice. ``own_license`` is the license
    declared in the file itself. ``origin`` is one of:

    - ``license_file``: the file has a name like LICENSE or COPYING. If it matches no template, its
      license is ``NOASSERTION``, and it still overrides license files in ancestor directories;
    - ``header``: the file contains its own notice, anywhere in its text;
    - ``inherited``: from the nearest license file in the same or an ancestor directory. This also
      overrides a header that only says "all rights reserved". If a directory has several license
      files, the highest similarity is used, with ties broken by the greatest path;
    - ``none``: no license was found, and the other license columns are null.

    Null and empty texts have no notice. Files with a null repo or path neither inherit nor
    propagate a license. Empty and ``.`` path segments are skipped. Duplicate rows are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    scanned_files = materialize(
        _match_file_notices(files, NoticeMatcher(templates, min_similarity))
    )
    nearest_licenses = _find_nearest_license_files(scanned_files)
    joined = lookup_join(
        scanned_files,
        nearest_licenses,
        ["repo", "directory"],
        "left",
        ["doc_id", "path"],
    )
    should_inherit = col("nearest").isNotNull() & (
        nvl("own.license", lit(ALL_RIGHTS_RESERVED)) == ALL_RIGHTS_RESERVED
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(should_inherit, "inherited")
        .when(col("own").isNotNull(), "header")
        .otherwise("none")
    )
    resolved_license = when(origin == "inherited", col("nearest")).otherwise(col("own"))
    return joined.select(
        "doc_id",
        "repo",
        "path",
        resolved_license["license"].alias("license"),
        origin.alias("origin"),
        resolved_license["similarity"].alias("similarity"),
        resolved_license["path"].alias("license_path"),
        col("own.license").alias("own_license"),
    )


def _match_file_notices(files: DataFrame, matcher: NoticeMatcher) -> DataFrame:
    def match_batch(texts: pa.Array) -> tuple:
        encoded = texts.dictionary_encode()
        matches = [matcher.best(text) for text in encoded.dictionary.to_pylist()]
        license_ids = pa.array([license_id for license_id, _ in matches], pa.string())
        similarities = pa.array([similarity for _, similarity in matches], pa.float64())
        return license_ids.take(encoded.indices), similarities.take(encoded.indices)

    path_segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    with_segments = files.select(
        "doc_id", "repo", "path", "text", path_segments.alias("steps")
    )
    candidate_text = when(
        col("text").rlike(f"(?i){LICENSE_KEYWORD_PATTERN}"), make_valid_utf8("text")
    )
    matched = add_columns(
        with_segments, candidate_text, match_batch, "license string, similarity double"
    )
    is_license_file = (
        try_element_at("steps", lit(-1)).rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    )
    license_id = coalesce("license", when(is_license_file, UNRECOGNIZED))
    own_license = struct("similarity", "path", license_id.alias("license"))
    return matched.select(
        "doc_id",
        "repo",
        "path",
        expr(
            "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory"
        ),
        is_license_file.alias("is_license_file"),
        when(license_id.isNotNull(), own_license).alias("own"),
    )


def _find_nearest_license_files(scanned_files: DataFrame) -> DataFrame:
    """Return the ``nearest`` license file for each directory with one in it or in an ancestor."""
    declared_licenses = (
        scanned_files.filter("is_license_file")
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(F.max("own").alias("declared"))
    )
    directories = materialize(
        scanned_files.select("repo", "directory").dropna().distinct()
    )
    ancestors = (
        directories.withColumn("steps", array_remove(split("directory", "/"), ""))
        .selectExpr("*", "explode(sequence(0, size(steps))) AS depth")
        .selectExpr(
            "* EXCEPT (steps)", "array_join(slice(steps, 1, depth), '/') AS ancestor"
        )
    )
    return (
        lookup_join(
            ancestors, declared_licenses, ["repo", "ancestor"], "inner", ["directory"]
        )
        .groupBy("repo", "directory")
        .agg(max_by("declared", "depth").alias("nearest"))
    )
