"""Find benchmark passages in training documents, tolerating a few substituted words.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes only the tokens at the ``#`` positions
of a mask, so it still matches when a token at a ``.`` position differs. Matching seeds give candidate
positions, where the document and benchmark are then compared token by token.

Items that share a template also share seeds. Comparing every hit on such a *hot* seed with each of
those items would be quadratic, so its windows are verified by joining on masked full-window hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    getbit,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.corpus import (
    ROW_KEY,
    join_decisions,
    select_keyed_texts,
    drop_rejected,
)
from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit words in the Bloom filter of benchmark seeds, regardless of benchmark size.
BLOOM_FILTER_WORDS = 1 << 21

# A seed is hot if it occurs in more than this many distinct benchmark contexts.
MAX_COMPARED_PLACES = 64
WINDOW_COLUMNS = (*ROW_KEY, "first_token", "n_tokens")


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, which are validated to detect every overlap.

    An overlap is ``window`` consecutive tokens with at most ``max_substitutions`` mismatches. An
    item shorter than the window must match exactly and in full. An item shorter than the shortest
    mask is indistinguishable from an ordinary phrase and never matches.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("####.##", "###.#..##")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= set("#.") and mask[:1] == mask[-1:] == "#"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of '#' and '.', and starts and ends with '#'"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _explode_seeds(rows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``text`` into one row per token ``position`` and mask that fits there, with its ``seed`` hash."""
    words = regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    tokenized = rows.withColumn(
        "tokens", transform(words, lambda word: xxhash64(word))
    ).drop("text")
    last_position = size("tokens") - seeds.shortest
    with_positions = tokenized.withColumn(
        "position", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    with_masks = with_positions.withColumn(
        "mask", explode(lit(list(range(len(seeds.masks)))))
    )

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = (
            get("tokens", col("position") + offset) for offset in _mask_offsets(mask)
        )
        return when(col("mask") == mask_index, xxhash64(lit(mask_index), *seed_tokens))

    span = get(lit([len(mask) for mask in seeds.masks]), "mask")
    seed = coalesce(
        *(hash_seed(*indexed_mask) for indexed_mask in enumerate(seeds.masks)), lit(0)
    )
    return with_masks.filter(col("position") + span <= size("tokens")).withColumn(
        "seed", seed
    )


def _context_columns(seeds: SpacedSeeds, side: str) -> list[Column]:
    """Return the seed's offset in its context, and the context: all tokens a window around the seed can cover."""
    seed_offset = least("position", lit(seeds.window - seeds.shortest))
    context = F.slice(
        "tokens", col("position") - seed_offset + 1, seed_offset + seeds.window
    )
    return [seed_offset.alias(f"{side}_lead"), context.alias(f"{side}_context")]


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter document seeds with a blocked Bloom filter of the benchmark seeds to reduce shuffle size."""
    word_index = pmod(shiftright("seed", 24), lit(BLOOM_FILTER_WORDS))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_filter = item_seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bits).alias("set_bits")
    )
    might_contain = (word_index == col("word")) & (
        col("set_bits").bitwiseAND(bits) == bits
    )
    return doc_seeds.join(broadcast(bloom_filter), might_contain)


def _window_tokens(side: str) -> Column:
    """Slice ``n_tokens`` tokens starting ``back`` tokens before the seed, or fewer at the end of the text."""
    return F.slice(
        f"{side}_context", col(f"{side}_lead") - col("back") + 1, col("n_tokens")
    )


def _explode_full_windows(contexts: DataFrame, *sides: str) -> DataFrame:
    """Explode into one row per offset ``back`` from the seed at which a full window fits on all ``sides``."""
    max_offset = array_min(array(*(f"{side}_lead" for side in sides)))
    min_length = array_min(array(*(size(_window_tokens(side)) for side in sides)))
    windows = contexts.withColumn("back", explode(sequence(lit(0), max_offset)))
    full_windows = windows.filter(min_length == col("n_tokens"))
    return (
        full_windows.withColumn("first_token", col("position") - col("back"))
        if "doc" in sides
        else full_windows
    )


def _is_within_tolerance(seeds: SpacedSeeds) -> Column:
    return col("n_substitutions") <= when(
        col("n_tokens") == seeds.window, seeds.max_substitutions
    ).otherwise(0)


def _verify_by_tokens(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join document and benchmark seeds, and compare the surrounding windows token by token."""
    hits = skew_aware_join(
        doc_seeds, item_seeds, ["seed"], spread=[*ROW_KEY, "position"], how="inner"
    )
    mismatches = zip_with(
        _window_tokens("doc"),
        _window_tokens("item"),
        lambda doc_token, item_token: doc_token != item_token,
    )
    n_substitutions = size(array_remove(mismatches, False)).alias("n_substitutions")
    return (
        _explode_full_windows(hits, "doc", "item")
        .select(*WINDOW_COLUMNS, "item_id", n_substitutions)
        .filter(_is_within_tolerance(seeds))
    )


def _verify_by_masks(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Hash the windows around the seeds for every combination of substituted positions, and join on the hash.

    The benchmark side is first deduplicated to one item per hash, which bounds fan-out when many items match.
    """
    substitution_counts = range(seeds.max_substitutions + 1)
    masks = [
        sum(1 << pos for pos in ignored)
        for count in substitution_counts
        for ignored in combinations(range(seeds.window), count)
    ]

    def explode_variants(windows: DataFrame) -> DataFrame:
        masked_tokens = transform(
            "window",
            lambda token, pos: when(getbit("ignored", pos) == 0, token).otherwise(0),
        )
        with_masks = windows.withColumn("ignored", explode(lit(masks)))
        hashed = with_masks.withColumns(
            {
                "variant": xxhash64(masked_tokens),
                "n_substitutions": bit_count("ignored"),
            }
        )
        return hashed.filter(_is_within_tolerance(seeds)).drop("window", "ignored")

    item_windows = _explode_full_windows(item_seeds, "item").select(
        "item_id", "n_tokens", _window_tokens("item").alias("window")
    )
    item_variants = (
        explode_variants(item_windows.distinct())
        .groupBy("variant")
        .agg(F.min("item_id").alias("item_id"))
    )
    window_sizes = item_seeds.select("seed", "n_tokens").distinct()
    hits = skew_aware_join(
        doc_seeds, window_sizes, ["seed"], spread=[*ROW_KEY, "position"], how="inner"
    )
    doc_windows = (
        _explode_full_windows(hits, "doc")
        .select(*WINDOW_COLUMNS, _window_tokens("doc").alias("window"))
        .distinct()
    )
    matches = skew_aware_join(
        explode_variants(doc_windows),
        item_variants,
        ["variant"],
        spread=WINDOW_COLUMNS,
        how="inner",
    )
    return matches.select(*WINDOW_COLUMNS, "item_id", "n_substitutions")


def _verify_candidates(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each overlapping window with at least its closest item. Both verification strategies agree on these."""
    hot_seeds = (
        item_seeds.groupBy("seed").count().filter(col("count") > MAX_COMPARED_PLACES)
    )
    if hot_seeds.isEmpty():
        return _verify_by_tokens(doc_seeds, item_seeds, seeds)
    doc_seeds = materialize(doc_seeds)
    flagged = skew_aware_join(
        item_seeds, hot_seeds, ["seed"], spread=["item_context"], weight="count"
    )
    rare_seed_matches = _verify_by_tokens(
        doc_seeds, flagged.filter(col("count").isNull()).drop("count"), seeds
    )
    return rare_seed_matches.union(
        _verify_by_masks(doc_seeds, flagged.filter(col("count").isNotNull()), seeds)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find every document window that overlaps the ``text`` of a benchmark item.

    Returns ``doc_id``, ``text_key``, the window's ``first_token`` (zero-based) and ``n_tokens``, and the
    ``item_id`` and ``n_substitutions`` of the closest item, with ties broken by smallest id. Tokens
    are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.

    Null and empty texts on either side never match, and texts are never truncated. Duplicate rows
    and items are reported once, null ids are preserved, and other columns are ignored. The result
    is empty if either input is empty.
    """
    exploded_items = _explode_seeds(
        benchmark.select("item_id", col("text").cast("string")), seeds
    )
    window_size = least(size("tokens"), lit(seeds.window)).alias("n_tokens")
    grouped_contexts = exploded_items.groupBy(
        "seed", window_size, *_context_columns(seeds, "item")
    )
    item_seeds = materialize(grouped_contexts.agg(F.min("item_id").alias("item_id")))
    doc_seeds = _apply_bloom_filter(
        _explode_seeds(select_keyed_texts(docs), seeds), item_seeds
    )
    doc_seeds = doc_seeds.select(
        *ROW_KEY, "position", "seed", *_context_columns(seeds, "doc")
    )
    closest = F.min(struct("n_substitutions", "item_id")).alias("closest")
    best_matches = (
        _verify_candidates(doc_seeds, item_seeds, seeds)
        .groupBy(*WINDOW_COLUMNS)
        .agg(closest)
    )
    return best_matches.select(
        *WINDOW_COLUMNS, "closest.item_id", "closest.n_substitutions"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report whether each row of ``docs`` is ``contaminated``, with the matching items and overlapping token count.

    Edge cases are handled as in :func:`find_overlaps`, and duplicate rows get identical results.
    """
    covered_positions = sequence(
        "first_token", col("first_token") + col("n_tokens") - 1
    )
    overlap_stats = materialize(
        find_overlaps(docs, benchmark, seeds)
        .groupBy(*ROW_KEY)
        .agg(
            size(array_distinct(flatten(collect_list(covered_positions)))).alias(
                "n_covered"
            ),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    n_values = overlap_stats.agg(F.sum(size("items") + 1)).first()[0] or 0
    return join_decisions(
        select_keyed_texts(docs).select(*ROW_KEY),
        overlap_stats,
        "left",
        n_values,
        keyed=True,
    ).select(
        "doc_id",
        col("n_covered").isNotNull().alias("contaminated"),
        coalesce("n_covered", lit(0)).cast("long").alias("n_overlap_tokens"),
        coalesce("items", array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` reported by :func:`find_overlaps`, preserving all columns."""
    return drop_rejected(docs, find_overlaps(docs, benchmark, seeds))
