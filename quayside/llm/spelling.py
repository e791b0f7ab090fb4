"""Group spelling variants using a permuterm index (Garfield, 1976).

Each word gets a terminator and is expanded into all its rotations. The rotation that ends in the
edited letter has the rest of the word as its prefix: ``colour`` gives ``r$colou``, and the range
for the prefix ``r$colo`` contains every word that differs only in that ``u``, plus ``color``, which
omits it. The rotations are sorted across the cluster and each range is scanned once.

A range contains at most one word per letter of the alphabet, plus one. All words in a range are
neighbours, so each word's neighbour count and best neighbour are computed without generating pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import ascii_lower
from quayside.operators.components import connected_components
from quayside.storage import checkpointed

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"

# Shorter words that are one edit apart are mostly different words, and rarer ones are noise.
MIN_LENGTH = 6
MIN_COUNT = 5

# A word is treated as a variant of a neighbour that is at least this many times as frequent.
MIN_RATIO = 5

# This byte never occurs in valid UTF-8, so words may contain any character.
TERMINATOR = b"\xff"

# Rotations of longer words are hashed, to avoid using space quadratic in the word length.
SPELLED_LENGTH = 64


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more letters.

    Only A to Z are lower-cased. Texts are never truncated, null or empty texts produce no words,
    and duplicate rows are not removed. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(F.col("word")))


def build_vocabulary(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets both thresholds, with its count ``n``."""
    eligible_words = words.filter(F.length("word") >= min_length)
    return (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _literal_rotations(words: DataFrame) -> DataFrame:
    """Return each ``rotation`` of the short words, and its ``prefix`` without the last letter.

    ``is_doubled`` is true if the omitted letter equals the one before it.
    """
    cut, length = F.col("cut"), F.length("word")

    def rotate(head_length: Column) -> Column:
        tail = F.substr("word", cut + 1)
        head = F.left("word", head_length)
        return F.concat(tail.cast("binary"), F.lit(TERMINATOR), head.cast("binary"))

    is_doubled = (cut > 1) & (
        F.substring("word", cut, 1) == F.substring("word", cut - 1, 1)
    )
    return (
        words.filter(length <= SPELLED_LENGTH + 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), length)))
        .select(
            "rank",
            F.when(length <= SPELLED_LENGTH, rotate(cut)).alias("rotation"),
            F.when(cut > 0, rotate(cut - 1)).alias("prefix"),
            is_doubled.alias("is_doubled"),
        )
    )


def _hashed_rotations(words: DataFrame) -> DataFrame:
    """Return rotations and prefixes of long words, as a 64-bit hash per side of the terminator.

    Each letter is hashed with its distance from the terminator, and a side's hash is the XOR of its
    letter hashes, so two cumulative XORs give the hashes of all rotations.
    """
    cut, length = F.col("cut"), F.col("length")
    letters = F.posexplode(F.array_prepend(F.split("word", ""), "")).alias(
        "cut", "letter"
    )
    word_window = Window.partitionBy("rank")
    head_window = word_window.orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
    tail_window = word_window.orderBy(F.desc("cut")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    head_letter_hash = F.xxhash64(cut, "letter")
    tail_letter_hash = F.xxhash64(length - cut, "letter")

    def build_rotation_key(head_hash: Column) -> Column:
        sides = (
            F.unhex(F.lpad(F.hex(side), 16, "0")) for side in (F.col("tail"), head_hash)
        )
        return F.concat(F.lit(TERMINATOR * 2), *sides)

    has_long_prefix = (cut > 0) & (length > SPELLED_LENGTH + 1)
    return (
        words.filter(F.length("word") > SPELLED_LENGTH)
        .withColumn("length", F.length("word"))
        .select("rank", "length", letters)
        .withColumn("head", F.bit_xor(head_letter_hash).over(head_window))
        .withColumn("before", F.lag("letter").over(word_window.orderBy("cut")))
        .withColumn("tail", F.zeroifnull(F.bit_xor(tail_letter_hash).over(tail_window)))
        .select(
            "rank",
            build_rotation_key(F.col("head")).alias("rotation"),
            F.when(
                has_long_prefix,
                build_rotation_key(F.col("head").bitwiseXOR(head_letter_hash)),
            ).alias("prefix"),
            F.col("letter").eqNullSafe(F.col("before")).alias("is_doubled"),
        )
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``rank``, ``n_near`` and the ``best`` neighbour's rank for words with neighbours."""
    # Index each rotation under two range keys: the full rotation and its prefix.
    range_keys = F.posexplode(F.array("rotation", "prefix")).alias("skipped", "range")
    index = (
        _literal_rotations(words)
        .unionByName(_hashed_rotations(words))
        .select("rank", "is_doubled", range_keys)
        .filter(F.col("range").isNotNull())
        .repartitionByRange("range")
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    range_window = (
        Window.partitionBy("range").orderBy("rank").rowsBetween(*unbounded_frame)
    )
    first_rank, second_rank = (
        F.nth_value("rank", position).over(range_window) for position in (1, 2)
    )
    is_longer = F.col("skipped") == 1
    # Deleting any letter in a run of equal letters gives the same word, so count only the first.
    is_insertion = is_longer & ~F.col("is_doubled")
    n_longer, n_shorter, n_insertions = (
        F.count_if(condition).over(range_window)
        for condition in (is_longer, ~is_longer, is_insertion)
    )
    n_neighbours = F.when(is_insertion, n_longer - 1 + n_shorter).when(
        is_longer, n_longer - 1
    )
    return (
        index.select(
            "rank",
            n_neighbours.otherwise(n_insertions).alias("met"),
            F.when(F.col("rank") == first_rank, second_rank)
            .otherwise(first_rank)
            .alias("best"),
        )
        .filter(F.col("best").isNotNull())
        .groupBy("rank")
        .agg(F.sum("met").alias("n_near"), F.min("best").alias("best"))
    )


def group_variants(counts: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word in ``counts`` (``word, n``).

    Words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. Its ``form`` is the most frequent neighbour (the first
    in code-point order on a tie), provided that it is at least ``min_ratio`` times as frequent;
    otherwise ``form`` and its count ``form_n`` are null. Following ``form`` transitively gives the
    group's ``root``.

    Words may be empty or of any length. Counts of duplicate words are summed, rows with a null word
    or count are dropped, other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    total_counts = (
        counts.select("word", "n").dropna().groupBy("word").agg(F.sum("n").alias("n"))
    )
    sorted_counts = total_counts.orderBy(F.desc("n"), "word")
    words = checkpointed(
        sorted_counts.withColumn("rank", F.monotonically_increasing_id())
    )

    # Most words have no neighbour. Leave them out of the join on ``best`` to avoid null-key skew.
    neighbours = _find_neighbours(words).join(
        words.toDF("form", "form_n", "best"), "best"
    )
    is_variant = F.col("form_n") >= min_ratio * F.col("n")
    variant_cols = {
        name: F.when(is_variant, F.col(name)) for name in ("form", "form_n", "best")
    }
    with_forms = checkpointed(
        words.join(neighbours, "rank", "left").withColumns(variant_cols)
    )
    # A form always has a smaller rank than its variant, so the root is its component's minimum.
    roots = connected_components(with_forms.select("rank", "best").dropna()).toDF(
        "rank", "least"
    )
    root_words = roots.join(words.select("word", "rank").toDF("root", "least"), "least")
    root = F.coalesce("root", "word").alias("root")
    return with_forms.join(root_words, "rank", "left").select(
        "word", "form", root, "n", F.zeroifnull("n_near").alias("n_near"), "form_n"
    )
