"""Persistent vector index, stored as a centroid table and a chunk table partitioned by cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.vectors import from_matrix, to_matrix
from tickerloom.operators.cells import Cells, assign_cells, cluster, pack_vectors
from tickerloom.operators.keyed import filter_new_rows
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.runtime import materialize
from tickerloom.schemas import EMBEDDING_DIM, TableSpec
from tickerloom.sources.lake import Lake

DEFAULT_INDEX = "chunk_index"

CENTRES = TableSpec(
    "centres",
    {"cell": "int", "cell_size": "bigint", "centre": "array<double>"},
    key=("cell",),
)

MEMBERS = TableSpec(
    "members",
    {
        "id": "string",
        "article_id": "string",
        "embedded_at": "timestamp",
        "embedding": "binary",
        "centre_distance": "double",
        "cell": "int",
    },
    key=("id",),
    partition_by=("cell",),
)


class VectorIndex:
    """An index of the chunks that have a valid embedding.

    Centroids are written last, so an interrupted build leaves the index unbuilt.
    """

    def __init__(
        self, lake: Lake, name: str = DEFAULT_INDEX, width: int = EMBEDDING_DIM
    ) -> None:
        self._centres = lake.table(CENTRES, f"{name}_{CENTRES.name}")
        self._members = lake.table(MEMBERS, f"{name}_{MEMBERS.name}")
        self._width = width

    def members(self) -> DataFrame:
        """Return the indexed chunks. Filtering on ``cell`` enables partition pruning."""
        return self._members.read()

    def cells(self) -> Cells:
        """Return the cell centroids and sizes as of build time, or no cells if the index is not built."""
        centroids = self._centres.read().toArrow().sort_by("cell")
        return Cells(
            to_matrix(centroids["centre"], self._width),
            centroids["cell_size"].to_numpy(),
        )

    def add(self, chunks: DataFrame) -> None:
        """Add new chunks to the index.

        The initial chunks are clustered into cells. Later chunks are assigned to the nearest centroid,
        and existing assignments never change. To recluster after data drift, build under a new name.
        """
        cells = self.cells()
        chunks = chunks.select("id", "article_id", "embedded_at", "embedding")
        if len(cells):
            new_vectors = filter_new_rows(
                pack_vectors(chunks, self._width), self.members(), ["id"]
            )
            self._members.write("append", assign_cells(new_vectors, cells))
        else:
            self._build(
                materialize(repartition_small_input(pack_vectors(chunks, self._width)))
            )

    def _build(self, vectors: DataFrame) -> None:
        cells, members = cluster(vectors, self._width)
        self._members.write("replace", members)
        centroids = {
            "cell": np.arange(len(cells)),
            "cell_size": cells.sizes,
            "centre": from_matrix(cells.centres),
        }
        self._centres.write(
            "replace", vectors.sparkSession.createDataFrame(pa.table(centroids))
        )
