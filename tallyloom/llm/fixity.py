"""Fixity audit of replicated WARC files with Merkle trees.

Each replica is read once to build a manifest of record hashes. A leaf hashes, in order, the records that start in one
offset range, and each inner node hashes its children, up to one root per file. The audit compares the replicas' roots
and descends only into mismatching nodes, so records are compared only in damaged ranges.

The manifest of a healthy replica can be stored as a trusted baseline, called a seal. Later audits then need only the
replica being checked, and can also detect corruption common to all replicas.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.documents import materialize
from tallyloom.llm.warc import read_records

LEAF_BYTES = 1 << 16
FAN_OUT = 16
INTACT = "intact"
CORRUPT = "corrupt"
MISSING = "missing"
ALTERED = "altered"
DISPUTED = "disputed"
MOVED = "moved"
UNSEALED = "unsealed"
# Reserved replica name for the seal (the baseline manifest).
SEAL = "(seal)"

_NODE_KEYS = ["archive", "node"]
_REPORT_COLUMNS = [
    "replica",
    "archive",
    "offset",
    "length",
    "record_id",
    "page_id",
    "url",
]


def _parent_index(position: str, width: int) -> Column:
    return F.call_function("div", F.col(position), F.lit(width))


def _hash_children(children: DataFrame, position: str, width: int) -> DataFrame:
    """Build one parent per ``width`` positions, hashing its children in order and flagging whether all are readable."""
    sorted_children = F.sort_array(F.collect_list(F.struct(position, "sha256")))
    nodes = children.groupBy(
        "replica", "archive", _parent_index(position, width).alias("parent")
    ).agg(
        F.sha2(F.to_json(sorted_children), 256).alias("sha256"),
        F.bool_and("is_readable").alias("is_readable"),
    )
    return materialize(nodes.withColumnRenamed("parent", "node"))


class MerkleTrees:
    """Merkle trees for all files of several replicas, given as a mapping of name to (archive, content) DataFrame.

    Files are matched by name, which must be unique within a replica. ``records`` is the manifest, and ``levels`` holds
    the nodes from the leaves up to the roots. If a ``seal`` from ``seal_of`` is given, trees are built for it too and
    it is treated as the source of truth.
    """

    def __init__(
        self,
        replicas: Mapping[str, DataFrame],
        leaf_bytes: int = LEAF_BYTES,
        fan_out: int = FAN_OUT,
        seal: DataFrame | None = None,
    ):
        if not replicas or leaf_bytes < 1 or fan_out < 2:
            raise ValueError(
                "An audit needs a replica, leaves of at least one byte and a fan-out of at least 2."
            )
        if SEAL in replicas:
            raise ValueError(f"No replica may be called {SEAL}.")
        self._is_sealed = seal is not None
        self._names = sorted(replicas)
        self._leaf_bytes = leaf_bytes
        self._fan_out = fan_out
        manifests = [
            read_records(archives, with_blocks=False)
            .fillna({"archive": ""})
            .withColumn("replica", F.lit(name))
            for name, archives in replicas.items()
        ]
        if self._is_sealed:
            manifests.append(
                seal.withColumn("replica", F.lit(SEAL)).select(manifests[0].columns)
            )
        self.records = materialize(reduce(DataFrame.unionByName, manifests))
        self.levels = [_hash_children(self.records, "offset", leaf_bytes)]
        max_node = self.levels[0].agg(F.max("node")).first()[0]
        while max_node:
            self.levels.append(_hash_children(self.levels[-1], "node", fan_out))
            max_node //= fan_out

    def roots(self) -> DataFrame:
        """Return the root ``sha256`` of each ``archive`` in each ``replica``."""
        return self.levels[-1].select("replica", "archive", "sha256")

    def seal_of(self, replica: str) -> DataFrame:
        """Return the hashes and locations of a replica's readable records, to be stored separately as a baseline."""
        return self.records.where(
            (F.col("replica") == replica) & F.col("is_readable")
        ).drop("replica")

    def _mismatching(self, nodes: DataFrame) -> DataFrame:
        n_trees = len(self._names) + self._is_sealed
        all_match = (
            (F.count("*") == n_trees)
            & (F.min("sha256") == F.max("sha256"))
            & F.bool_and("is_readable")
        )
        mismatches = (
            nodes.groupBy(*_NODE_KEYS)
            .agg(all_match.alias("agree"))
            .where(~F.col("agree"))
        )
        return materialize(mismatches.select("archive", F.col("node").alias("parent")))

    def suspect_records(self) -> DataFrame:
        """Descend from the mismatching roots and return the manifest rows under the mismatching leaves."""

        def filter_children(
            parents: DataFrame, children: DataFrame, position: str, width: int
        ) -> DataFrame:
            return children.withColumn("parent", _parent_index(position, width)).join(
                parents, parents.columns, "left_semi"
            )

        mismatches = self._mismatching(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            mismatches = self._mismatching(
                filter_children(mismatches, level, "node", self._fan_out)
            )
        return filter_children(
            mismatches, self.records, "offset", self._leaf_bytes
        ).drop("parent")

    def findings(self) -> DataFrame:
        """Return one row per damaged record copy, with its ``status`` and the replica to ``repair_from``, if any.

        A copy is ``corrupt`` if it is unreadable or fails its own checksums, and ``missing`` if another replica has
        the record and this one has nothing in its place. A readable copy is ``altered`` if more replicas hold another
        version, and ``disputed`` on a tie. It is ``moved`` if it is valid but the replicas disagree on its offset.
        With a seal, copies are compared only against the seal, and readable copies not listed in it are ``unsealed``.
        """
        # Attribute unreadable bytes to the record that another replica has at the same offset.
        readable_key = F.when(
            F.col("is_readable"), F.struct("record_id", "page_id", "url")
        )
        record_key = F.coalesce(
            readable_key,
            F.min(readable_key).over(Window.partitionBy("archive", "offset")),
        )
        occurrence = F.row_number().over(
            Window.partitionBy("archive", "replica", "record").orderBy("offset")
        )
        copy_info = F.struct(
            "offset",
            "length",
            F.when(F.col("is_readable"), F.col("sha256")).alias("version"),
        )
        records = (
            self.suspect_records()
            .repartition("archive")
            .withColumn("record", record_key)
            .withColumn("repeat", occurrence)
            .groupBy("archive", "record", "repeat")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("replica", copy_info))
                ).alias("copies")
            )
        )

        readable_copies = F.filter(
            F.map_values("copies"), lambda copy: copy["version"].isNotNull()
        )

        def count_votes(version: Column) -> Column:
            return F.size(
                F.filter(readable_copies, lambda copy: copy["version"] == version)
            )

        max_votes = F.array_max(F.transform(readable_copies["version"], count_votes))
        top_versions = F.array_distinct(
            F.filter(
                readable_copies["version"],
                lambda version: count_votes(version) == max_votes,
            )
        )
        valid_copies = F.map_filter(
            "copies", lambda _, copy: copy["version"] == F.col("winner")
        )
        replica_copy = F.col("copies")[F.col("replica")]
        if self._is_sealed:
            baseline = F.col("copies")[SEAL]
            winner = baseline["version"]
            is_expected = baseline.isNotNull()
            has_moved = baseline["offset"] != replica_copy["offset"]
        else:
            winner = F.when(F.size(top_versions) == 1, F.get(top_versions, 0))
            is_expected = F.col("record").isNotNull()
            has_moved = F.exists(
                F.map_values(valid_copies),
                lambda copy: copy["offset"] != replica_copy["offset"],
            )
        status = (
            F.when(replica_copy.isNull(), F.when(is_expected, MISSING))
            .when(replica_copy["version"].isNull(), CORRUPT)
            .when(F.col("winner").isNull(), UNSEALED if self._is_sealed else DISPUTED)
            .when(replica_copy["version"] != F.col("winner"), ALTERED)
            .when(has_moved, MOVED)
        )
        repair_from = F.array_min(F.array_remove(F.map_keys(valid_copies), SEAL))
        return (
            records.withColumn("winner", winner)
            .withColumn("replica", F.explode(F.lit(self._names)))
            .withColumns(
                {"status": status, "repair_from": repair_from, "own": replica_copy}
            )
            .where(F.col("status").isNotNull())
            .select(
                "replica",
                "archive",
                "own.offset",
                "own.length",
                "record.*",
                "status",
                "repair_from",
            )
        )


def audit_replicas(
    replicas: Mapping[str, DataFrame],
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the status of every record copy: ``MerkleTrees.findings`` plus all remaining copies as ``intact``.

    The columns are replica, archive, offset, length, record_id, page_id, url, status and repair_from. A missing copy
    has no offset or length. All records of a null, empty or absent file are reported as missing, and a null file name
    is treated as the empty string. Duplicate records within a file are audited separately. Extra input columns are
    ignored, and empty replicas produce no rows.
    """
    trees = MerkleTrees(replicas, leaf_bytes, fan_out)
    findings = materialize(trees.findings())
    intact = trees.records.join(findings, ["replica", "archive", "offset"], "left_anti")
    return findings.unionByName(
        intact.select(*_REPORT_COLUMNS, F.lit(INTACT).alias("status")),
        allowMissingColumns=True,
    )
