"""Chat formatting: replay event logs into final messages and render them with a loss mask.

Each conversation is split into parts of ``turns_per_part`` turn numbers. The log is shuffled once, by conversation and
part. Replay and rendering both reuse that partitioning, so a very long conversation is distributed across many tasks.
"""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.llm.documents import null_to_max_long, null_to_empty, materialize
from tallyloom.operators.batches import Batches, extended_schema
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_row_number

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
TURNS_PER_PART = 256

_EARLIER_REGENERATION = "earlier regeneration"
_PART_KEYS = ["conv_id", "part"]
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as opening marker, role, separator, text, closing marker and newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker. Escaped content contains no markers, so neither a parser nor a tokenizer can mistake it for a turn boundary.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        suffixes = "".join(marker[1:] for marker in markers)
        has_prefix_overlap = sum(
            other.startswith(marker) for marker in markers for other in markers
        ) > len(markers)
        if has_prefix_overlap or any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in markers
        ):
            raise ValueError(
                "Markers need two or more characters and no backslash, and must not be able to overlap."
            )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in astuple(self):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.opening) + 1)
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, re.escape(self.closing) + r"\n")
        return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one message event per row.

    Turns are renumbered from 0, ordered by ``turn`` (nulls last), then role and text. Duplicate rows remain separate
    turns. Conversations that are already numbered this way are detected from the key columns alone, so only the texts
    of the remaining conversations are sorted.
    """
    rows = turns.select(
        "conv_id",
        null_to_max_long("turn").alias("given"),
        "role",
        null_to_empty("text").alias("text"),
    )
    n_turns = F.count("*")
    is_irregular = (
        (F.min("given") != 0)
        | (F.max("given") != n_turns - 1)
        | (F.count_distinct("given") != n_turns)
    )
    irregular_convs = materialize(
        rows.groupBy("conv_id")
        .agg(is_irregular.alias("is_irregular"))
        .where("is_irregular")
    )
    rows = join_group_summary(rows, irregular_convs, ["conv_id"])
    numbered = rows.where(F.isnull("is_irregular")).withColumn("turn", F.col("given"))
    if not irregular_convs.isEmpty():
        renumbered = with_row_number(
            rows.where("is_irregular"),
            ["given", "role", "text"],
            "turn",
            by=["conv_id"],
            start=0,
        )
        numbered = numbered.unionByName(renumbered)
    return numbered.select(
        "conv_id",
        F.col("turn").alias("seq"),
        "turn",
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def _part_number(turns_per_part: int) -> Column:
    return F.call_function("div", null_to_max_long("turn"), F.lit(turns_per_part))


def _carry_forward_regenerations(log: DataFrame) -> DataFrame:
    """Return one synthetic event per part for the latest regeneration in the preceding parts, if there is one."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_seq = F.max(F.when(F.col("kind") == REGENERATE, F.col("seq")))
    parts = log.groupBy(*_PART_KEYS).agg(
        F.min("turn").alias("turn"),
        F.max(latest_seq).over(preceding_window).alias("seq"),
    )
    return parts.where(F.col("seq").isNotNull()).withColumn(
        "kind", F.lit(_EARLIER_REGENERATION)
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log (conv_id, seq, turn, kind, role, text) into one row per turn: conv_id, part, turn, role, text.

    Events are applied in ``seq`` order. A ``message`` or ``edit`` sets its turn's text and a ``delta`` appends to it.
    A ``regenerate`` also sets the text, and discards all prior content of later turns. A turn's role is its last
    non-null role, or empty if there is none.

    Events are deduplicated, and those with an unknown or null kind are ignored. Null text is treated as empty, a null
    ``seq`` or ``turn`` sorts last, and rows with a null ``conv_id`` form one conversation. Ties on ``seq`` are broken
    by sorting deltas last, then by text and role. Other columns are ignored.
    """
    kind, seq = F.col("kind"), F.col("seq")
    log = events.where(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE)).select(
        "conv_id",
        _part_number(turns_per_part).alias("part"),
        null_to_max_long("turn").alias("turn"),
        null_to_max_long("seq").alias("seq"),
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    log = (
        log.unionByName(_carry_forward_regenerations(log), allowMissingColumns=True)
        .repartition(*_PART_KEYS)
        .distinct()
    )

    cumulative_window = Window.partitionBy(*_PART_KEYS).orderBy("turn")
    sequence_window = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        seq, kind == DELTA, "text", "role"
    )
    full_turn_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    branch_start = F.max(
        F.when(kind.isin(REGENERATE, _EARLIER_REGENERATION), seq)
    ).over(cumulative_window)
    # Drop superseded events before collect_list, so a turn needs no more memory than its final text.
    active_events = (
        log.withColumn("branch_start", F.coalesce(branch_start, seq))
        .where(kind != _EARLIER_REGENERATION)
        .withColumn("step", F.row_number().over(sequence_window))
        .withColumn(
            "last_set",
            F.max(F.when(kind != DELTA, F.col("step")).otherwise(0)).over(
                full_turn_window
            ),
        )
        .withColumn("speaker", F.last("role", ignorenulls=True).over(full_turn_window))
        .where((seq >= F.col("branch_start")) & (F.col("step") >= F.col("last_set")))
    )
    text_chunks = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return active_events.groupBy(*_PART_KEYS, "turn").agg(
        null_to_empty(F.max("speaker")).alias("role"),
        F.array_join(text_chunks, "").alias("text"),
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render the output of ``replay_events`` as conv_id, part, text and loss_spans.

    A conversation's text is the concatenation of its parts in ascending order. For each turn of ``trained_role``,
    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of its escaped text within the part, in code points.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    preceding_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.zeroifnull(F.sum(F.length("rendered")).over(preceding_window)) + F.length(
        "head"
    )
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    turns = (
        messages.select(
            *_PART_KEYS,
            "turn",
            "role",
            header.alias("head"),
            template.escape(F.col("text")).alias("body"),
        )
        .withColumn(
            "rendered", F.concat("head", "body", F.lit(template.closing + "\n"))
        )
        .withColumn("span", F.when(F.col("role") == trained_role, span))
    )
    parts = turns.groupBy(*_PART_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("turn", "rendered", "span"))).alias(
            "turns"
        )
    )
    return parts.select(
        *_PART_KEYS,
        F.array_join("turns.rendered", "").alias("text"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert an event log to training text with ``replay_events`` and ``render_messages``. An empty log returns no rows."""
    return render_messages(replay_events(events, turns_per_part), template)


def compute_transcript_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute a digest of each, to validate an export against its source.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn), loss_chars and loss_sha256
    (over the unescaped text under the loss mask) and formatted_chars. Parts are parsed before the shuffle. SHA-256 is
    sequential, so each conversation's parts are then streamed in order through one hash state, a batch at a time.
    """
    return _compute_digests(formatted, template, is_split=F.lit(True))


def digest_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``compute_transcript_digests`` to ``format_chats``, reshuffling the text of multi-part conversations only.

    These are identified from the log's key columns. All others are hashed in the partition where they were rendered.
    """
    part = _part_number(turns_per_part)
    split_convs = materialize(
        events.groupBy("conv_id")
        .agg((F.min(part) < F.max(part)).alias("is_split"))
        .where("is_split")
    )
    formatted = join_group_summary(
        format_chats(events, template, turns_per_part), split_convs, ["conv_id"]
    )
    return _compute_digests(formatted, template, F.isnotnull("is_split"))


def _compute_digests(
    formatted: DataFrame, template: ChatTemplate, is_split: Column
) -> DataFrame:
    text = F.col("text")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
    parts = formatted.withColumn("turns", template.parse(text)).select(
        *_PART_KEYS,
        F.size("turns").alias("n_turns"),
        F.length(text).alias("n_chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(loss_texts, "").alias("masked"),
        is_split.alias("is_split"),
    )
    digest_columns = (
        "n_turns",
        F.sha2("lines", 256),
        F.length("masked"),
        F.sha2("masked", 256),
        "n_chars",
    )
    parts = parts.withColumns(
        {name: F.when(F.col("is_split"), F.col(name)) for name in ("lines", "masked")}
        | {
            "whole": F.when(
                ~F.col("is_split"),
                F.struct(*digest_columns).cast(f"struct<{_DIGEST_SCHEMA}>"),
            )
        }
    )
    schema = extended_schema(parts, ["conv_id"], _DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(conv_id: object, conv_parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for part in conv_parts:
            if not part["is_split"]:
                return {"conv_id": conv_id} | part["whole"]
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["masked"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["masked"])
            n_chars += part["n_chars"]
        return dict(
            zip(
                arrow_schema.names,
                (
                    conv_id,
                    n_turns,
                    turns_hash.hexdigest(),
                    loss_chars,
                    loss_hash.hexdigest(),
                    n_chars,
                ),
            )
        )

    def digest_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions(*_PART_KEYS)
        .mapInArrow(digest_partition, schema)
    )
