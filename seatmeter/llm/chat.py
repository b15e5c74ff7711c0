"""Format conversations for supervised fine-tuning using a declarative chat template.

The template defines a finite-state machine whose state is the previous turn's role. It validates turn order, and each
transition emits text segments with a loss mask flag. Since only that state is carried between turns, very long
conversations are split into chunks and processed in parallel. Formatting uses no Python UDFs.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    url_encode,
    when,
)

from seatmeter.llm.tasks import (
    Results,
    Batches,
    batch_by_size,
    map_partitions,
    shuffle_partitions,
    stored,
)

TURNS_PER_PART = 1024

# Capped because Spark samples a few hundred turns per range partition to compute the partition bounds.
_MAX_RANGES = 1000
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "fault string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed role transitions and the serialization format of a conversation.

    Attributes:
        first_roles: Roles allowed in the first turn.
        next_roles: Maps each role to the roles allowed to follow it.
        last_roles: Roles allowed in the last turn.
        trained_roles: Roles whose text is included in the loss.
        turn_start, role_end, turn_end: Delimiters written before the role, before the text and after the text.
        control_strings: Special tokens that are escaped in turn text to prevent injection.
        train_turn_end: Whether the loss includes a trained turn's end delimiter, which teaches the model to stop.
    """

    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    trained_roles: tuple[str, ...]
    turn_start: str
    role_end: str
    turn_end: str
    control_strings: tuple[str, ...]
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.control_strings}
        for control in self.control_strings:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped by a backslash after its first character"
                )
        if not (
            self.turn_start.startswith(self.control_strings)
            and self.turn_end.startswith(self.control_strings)
        ):
            raise ValueError(
                "The marks around a turn have to start with a control string"
            )
        if not re.match(r"[^\w.*%+-]", self.role_end):
            raise ValueError(
                "role_end has to start with a character that no encoded role can hold"
            )

    def escape_pattern(self) -> str:
        """Return a regex matching the first character of a control string, even if backslashes already follow it.

        Escaping inserts one more backslash after that character. This is reversible and leaves other text unchanged.
        """
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in self.control_strings
        )

    def unescape(self, text: str) -> str:
        """Undo control string escaping to restore a turn's original text."""
        return re.sub(rf"({self.escape_pattern()})\\", r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        *turns, remainder = formatted_text.split(self.turn_end)
        if remainder or not all(turn.startswith(self.turn_start) for turn in turns):
            raise ValueError("The text was not written by this template")
        for turn in turns:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield unquote_plus(role), self.unescape(text)


CHATML = ChatTemplate(
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    },
    last_roles=("assistant",),
    trained_roles=("assistant",),
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation, or several parts if its turn count or turn numbers exceed ``turns_per_part``.
    The columns are ``conv_id``, ``turns_before`` (the turn count of earlier parts), ``is_whole``, ``segments`` (each a
    ``text`` and its ``loss`` flag), the concatenated ``text``, and ``fault``, the part's first validation error. That
    is null, or one of ``unknown_role``, ``unnumbered``, ``repeated_turn``, ``out_of_order`` and ``unfinished``.
    Invalid turns are still formatted.

    A null text or role is treated as empty, and roles are URL-encoded. Rows with a null ``conv_id`` form a single
    conversation. Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept.
    Text is never truncated, and empty input returns no rows.
    """
    null_turn_sentinel = lit(2**63 - 1)
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), null_turn_sentinel).alias("turn"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    normalized_df = _with_chunk_keys(normalized_df, turns_per_part)
    # Including ``is_whole`` in the keys lets Spark push a filter on it down before any turn is formatted.
    chunk_window = Window.partitionBy("stretch", "is_whole").orderBy(
        "turn", "role", "text"
    )
    transitions_df = normalized_df.join(
        _chunk_start_states(normalized_df, turns_per_part), "stretch"
    ).withColumns(
        {
            "step": row_number().over(chunk_window) - 1,
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
            "previous_turn": coalesce(lag("turn").over(chunk_window), "entry_turn"),
        }
    )
    position = col("turns_before") + col("step")
    role = col("role")
    error = (
        when(~role.isin(*template.next_roles), "unknown_role")
        .when(col("turn") == null_turn_sentinel, "unnumbered")
        .when(col("turn") == col("previous_turn"), "repeated_turn")
        .when(~_is_valid_transition(template), "out_of_order")
        .when(
            (position == col("all_turns") - 1) & ~role.isin(*template.last_roles),
            "unfinished",
        )
    )
    formatted_turn = struct(
        position.alias("position"),
        _segments(template).alias("segments"),
        error.alias("fault"),
    )
    parts_df = transitions_df.groupBy(
        "stretch", expr(f"step DIV {turns_per_part:d}"), "is_whole"
    ).agg(sort_array(collect_list(formatted_turn)).alias("turns"))
    return parts_df.select(
        "stretch.conv_id",
        col("turns")[0]["position"].alias("turns_before"),
        "is_whole",
        flatten("turns.segments").alias("segments"),
        array_join(flatten("turns.segments")["text"], "").alias("text"),
        get(array_compact("turns.fault"), 0).alias("fault"),
    )


def audit_conversations(
    parts_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of each one's training content.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` parsed turns. ``loss_chars``
    and ``loss_sha256`` cover the unescaped segments included in the loss. ``formatted_chars`` is the text length, and
    ``fault`` is the first validation error across all parts. A hash has to be computed sequentially, so the parts of a
    long conversation are streamed through a single task in order; single-part conversations are not shuffled.
    """
    split_df = (
        parts_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turns_before")
    )
    digest_fn = partial(_digest_conversations, template=template)
    return map_partitions(parts_df.filter("is_whole"), digest_fn, _AUDIT_SCHEMA).union(
        map_partitions(split_df, digest_fn, _AUDIT_SCHEMA)
    )


def _with_chunk_keys(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the chunk key ``stretch`` to each turn. As a struct, it works as a join key even if ``conv_id`` is null.

    Turns are chunked by turn number. Duplicate or missing numbers can cause unbounded skew, so oversized chunks are
    further range-partitioned in turn order. Even identical rows are distributed across the ranges.
    """
    chunk_number = expr(f"turn DIV {turns_per_part:d}").alias("number")
    df = df.withColumn(
        "stretch", struct("conv_id", chunk_number, lit(0).alias("range"))
    )
    hot_keys_df = stored(
        df.groupBy("stretch").count().filter(col("count") > turns_per_part),
        "crowded_stretches",
    )
    if hot_keys_df.isEmpty():
        return df
    skewed_df = stored(
        df.join(hot_keys_df, "stretch", "semi").withColumn(
            "row", monotonically_increasing_id()
        ),
        "ties",
    )
    n_ranges = min(shuffle_partitions(df.sparkSession), _MAX_RANGES)
    partitioned_df = skewed_df.repartitionByRange(
        n_ranges, "conv_id", "turn", "role", "text", "row"
    ).drop("row")
    rekeyed_df = partitioned_df.withColumn(
        "stretch", col("stretch").withField("range", spark_partition_id())
    )
    return df.join(hot_keys_df, "stretch", "anti").unionByName(
        stored(rekeyed_df, "ranges_of_ties")
    )


def _chunk_start_states(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each chunk's preceding role and turn number (null for the first chunk) and its conversation offset."""
    chunks_df = df.groupBy("stretch").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("exit")
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    ordered_window = conversation_window.orderBy("stretch.number", "stretch.range")
    return chunks_df.select(
        "stretch",
        lag("exit.role").over(ordered_window).alias("entry_state"),
        lag("exit.turn").over(ordered_window).alias("entry_turn"),
        (F.sum("turns").over(ordered_window) - col("turns")).alias("turns_before"),
        F.sum("turns").over(conversation_window).alias("all_turns"),
        (
            F.sum("turns").over(conversation_window)
            <= least("turns", lit(turns_per_part))
        ).alias("is_whole"),
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    """Return whether the template allows a transition from ``state`` to ``role``."""
    is_allowed = when(isnull("state"), col("role").isin(*template.first_roles))
    for state, roles in template.next_roles.items():
        is_allowed = is_allowed.when(col("state") == state, col("role").isin(*roles))
    return is_allowed.otherwise(False)


def _segments(template: ChatTemplate) -> Column:
    is_trained = col("role").isin(*template.trained_roles)
    segments = (
        (
            concat(
                lit(template.turn_start), url_encode("role"), lit(template.role_end)
            ),
            lit(False),
        ),
        (regexp_replace("text", template.escape_pattern(), r"$0\\"), is_trained),
        (lit(template.turn_end), is_trained & lit(template.train_turn_end)),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _digest_conversations(pieces: Batches, template: ChatTemplate) -> Results:
    for rows in batch_by_size(
        _iter_conversation_digests(pieces, template), 10_000, size=lambda _: 1
    ):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _iter_conversation_digests(
    pieces: Batches, template: ChatTemplate
) -> Iterator[dict]:
    for conv_id, parts in groupby(
        (part for batch in pieces for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        row = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "fault": None,
        }
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            for text in (
                template.unescape(segment["text"])
                for segment in part["segments"]
                if segment["loss"]
            ):
                loss_hash.update(text.encode())
                row["loss_chars"] += len(text)
            row["formatted_chars"] += len(part["text"])
            row["fault"] = row["fault"] or part["fault"]
        yield row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
