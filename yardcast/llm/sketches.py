"""8-bit quantized sketches that replace embeddings wherever they would be shuffled many times.

Quantization rotates a vector by a small angular error (``blur``). By the triangle inequality, the
angle between two sketches differs from that between their vectors by at most twice the maximum
error. Sketches therefore decide every pair outside a narrow uncertainty band around the similarity
threshold, and only pairs inside the band need the full-precision vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.arrays import from_matrix
from yardcast.functions.sql import double_literal
from yardcast.llm.vectors import Vectors, group_by_space
from yardcast.operators.frames import aggregate_by_key
from yardcast.operators.groups import align
from yardcast.operators.tasks import map_batches
from yardcast.sources.workspace import Workspace

_PAIRS_SCHEMA = {"vec_id": "bigint", "neighbour": "bigint", "cosine": "double"}
# Widens the uncertainty band enough to absorb double-precision rounding errors.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SketchedVectors:
    """Exact and quantized views of one materialized table (``vec_id``, ``space``, ``vector``)."""

    exact: DataFrame
    coarse: DataFrame
    blur: float

    @classmethod
    def of(cls, vectors_df: DataFrame, workspace: Workspace) -> SketchedVectors:
        """Quantize and materialize vectors, which must be finite and nonzero."""
        schema = {
            **dict(vectors_df.dtypes),
            "sketch": "array<tinyint>",
            "blur": "double",
        }

        def quantize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, vectors in group_by_space(batch):
                    quantized, angular_errors = vectors.rounded()
                    columns = [*rows.columns, from_matrix(quantized), angular_errors]
                    yield pa.record_batch(columns, list(schema))

        sketched_df = workspace.settle(
            "nodes", map_batches(vectors_df, quantize_batches, schema)
        )
        (max_angular_error,) = sketched_df.selectExpr("coalesce(max(blur), 0D)").first()
        quantized_df = sketched_df.selectExpr("vec_id", "space", "sketch AS vector")
        return cls(
            sketched_df.select("vec_id", "space", "vector"),
            quantized_df,
            max_angular_error,
        )

    def band(self, threshold: float) -> tuple[float, float]:
        """Return the minimum sketch cosines at which a pair may, and must, meet ``threshold``."""
        angle = math.acos(threshold)
        margin = 2 * self.blur
        lower_bound = max(
            math.cos(min(angle + margin, math.pi)) - _TOLERANCE, _TOLERANCE
        )
        return lower_bound, math.cos(max(angle - margin, 0)) + _TOLERANCE

    def confirm(self, pairs_df: DataFrame, threshold: float) -> DataFrame:
        """Filter distinct pairs with a sketch ``cosine`` to those that truly meet ``threshold``.

        Pairs inside the uncertainty band are rescored with their exact cosine. To avoid skew, no
        vector may appear in a large fraction of the pairs.
        """

        def rescore_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, vectors in group_by_space(batch):
                    cosines = vectors.paired_cosines(Vectors.of(rows["other"]))
                    columns = [rows["vec_id"], rows["neighbour"], cosines]
                    yield pa.record_batch(columns, list(_PAIRS_SCHEMA)).filter(
                        cosines >= threshold
                    )

        is_certain = f"(cosine >= {double_literal(self.band(threshold)[1])})"
        endpoints_expr = "explode(array(vec_id, neighbour)) AS member"
        endpoints_df = pairs_df.filter(f"NOT {is_certain}").selectExpr(
            "vec_id", "neighbour", endpoints_expr
        )
        joined_df = align(
            endpoints_df, self.exact.withColumnRenamed("vec_id", "member"), ["member"]
        )
        aggregations = {
            "space": "max(space)",
            "vector": "min(vector)",
            "other": "max(vector)",
        }
        verified_df = map_batches(
            aggregate_by_key(joined_df, ["vec_id", "neighbour"], aggregations),
            rescore_pairs,
            _PAIRS_SCHEMA,
        )
        return pairs_df.filter(is_certain).unionByName(verified_df)
