"""Format chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.expressions import text_or_empty
from hailfare.llm.ranking import rank_within_groups
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

_SIDES = ("chosen", "rejected")
_UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), self._body(turn), F.lit(self.between_turns)
            )

        return F.concat_ws("", F.transform(turns, render_turn))

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as ``(start, end)`` spans in the rendered text.

        Each span covers the text and end delimiter of a turn whose role is in ``trained_roles``.
        Offsets are computed from lengths, so delimiters embedded in a message cannot corrupt them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            spans = acc["spans"]
            span = F.struct(start.alias("start"), end.alias("end"))
            is_trained_role = turn["role"].isin(*self.trained_roles)
            spans = F.when(is_trained_role, F.array_append(spans, span)).otherwise(
                spans
            )
            return F.struct(
                (end + len(self.between_turns)).alias("length"), spans.alias("spans")
            )

        acc_schema = (
            "struct<length: long, spans: array<struct<start: long, end: long>>>"
        )
        return F.aggregate(
            turns, F.struct(F.lit(0), F.array()).cast(acc_schema), accumulate_spans
        )["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = 1024,
) -> DataFrame:
    """Split conversation pairs ``(conv_id, turn, role, text)`` at their first differing turn.

    The leading ``shared_turns`` with matching role and text are rendered once, as ``prompt``. The
    remaining turns form the ``chosen`` and ``rejected`` completions, and ``chosen_mask`` and
    ``rejected_mask`` hold their loss masks as code point spans. Each pair normally produces one
    row with ``page`` 0. If either side has more than ``turns_per_page`` turns, the pair is
    paginated so that no conversation has to fit in a single task. Pages must be read in order.

    Identical conversations have empty completions, and an unmatched conversation has an empty
    prompt. Duplicate rows count once. Turns with the same number are ordered by role and text, and
    null turn numbers sort last. Null text is treated as empty, a null role becomes ``unknown``, and
    null ids form a single pair. Text is never truncated, empty input produces empty output, and
    other columns are ignored.
    """
    turns = _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected"))
    long_sides = (
        turns.groupBy("pair", "side").count().filter(F.col("count") > turns_per_page)
    )
    long_pairs = broadcast_if_small(long_sides.select("pair"))
    single_page_df = _collect_pages(
        turns.join(long_pairs, "pair", "left_anti").selectExpr("*", "0L AS page")
    )
    multi_page_df = _paginate_long_pairs(
        turns.join(long_pairs, "pair", "left_semi"), turns_per_page
    )
    pages = multi_page_df.unionByName(single_page_df, allowMissingColumns=True)

    turn_matches = F.zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b))
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False) - 1
    ).cast("int")
    split_pages = pages.withColumn(
        "shared", F.when(F.expr("page > fork"), 0).otherwise(prefix_length)
    )
    completions = {
        side: F.slice(side, F.col("shared") + 1, F.size(side)) for side in _SIDES
    }
    return split_pages.select(
        "pair.conv_id",
        "page",
        F.col("shared").alias("shared_turns"),
        template.render(F.slice("chosen", 1, F.col("shared"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(_UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    pair_key = F.struct("conv_id").alias("pair")
    return df.select(pair_key, F.lit(side).alias("side"), message.alias("message"))


def _paginate_long_pairs(turns: DataFrame, turns_per_page: int) -> DataFrame:
    """Paginate long pairs and add ``fork``, the first page on which a pair's sides differ."""
    ranked_turns = rank_within_groups(turns.distinct(), ["pair", "side"], "message")
    pages = materialize(
        _collect_pages(
            ranked_turns.selectExpr("*", f"rank div {turns_per_page} AS page")
        )
    )
    first_diff_pages = (
        pages.filter("chosen <> rejected")
        .groupBy("pair")
        .agg(F.min("page").alias("fork"))
    )
    return pages.join(broadcast_if_small(first_diff_pages), "pair", "left")


def _collect_pages(turns: DataFrame) -> DataFrame:
    """Collect each page's chosen and rejected turns into ordered ``(role, text)`` arrays."""

    def collect_sorted_turns(side: str) -> Column:
        messages = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("message")))
        )
        return F.transform(
            messages, lambda message: message.dropFields("unnumbered", "turn")
        ).alias(side)

    return turns.groupBy("pair", "page").agg(*map(collect_sorted_turns, _SIDES))
