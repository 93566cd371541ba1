"""Benchmark text in training documents, found through a positional inverted index. Built-in functions only.

The index holds a posting for every word of the corpus. It is sharded by document, so building it needs no shuffle, and
one index serves any number of benchmarks. A benchmark item is looked up window by window: the posting lists of a
window's rarest words are shifted by the words' offsets in it and intersected. The few places that remain are checked
against the document itself, so the long lists of common words are never joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.key_filters import sparse_lookup
from varve.llm.words import NOT_ALPHANUMERIC
from varve.operators.joins import lookup_join
from varve.storage import StagingPath, materialize, get_shared_folder

# A word is a run of ASCII letters, digits and characters beyond ASCII. Java looks single characters up in a table,
# which is five times as fast as testing ranges.
WORD = "[^" + "".join(rf"\x{code:02x}" for code in NOT_ALPHANUMERIC) + "]+"

# Up to this many distinct words or windows are broadcast to the index, as rows of three numbers at most.
# A larger benchmark is joined by a shuffle.
BROADCAST_WORDS = 2_000_000


def build_inverted_index(documents: DataFrame) -> DataFrame:
    """The index: ``term``, ``doc_id`` and ``position`` of every word. Store it as Parquet, in any order.

    A term is a hash of the word in lower case; words that share one only add places to be checked. All lists that a
    benchmark needs are picked out in one scan, so sorting the postings would cost memory and save nothing. Null texts
    and rows without an id have no postings.
    """
    words = F.posexplode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias(
        "position", "word"
    )
    placed = documents.filter("doc_id IS NOT NULL").select("doc_id", words)
    return placed.select(_hash_term(F.col("word")).alias("term"), "doc_id", "position")


def find_phrase_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Each occurrence of a benchmark window: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and ``exact``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, with A-Z in
    lower case; a shorter item is one window, and an item without words or id has none. A proximity match has the
    window's rarest word in its place and every other word at most ``slop`` positions from its own.

    ``index`` holds the stored :func:`postings` of the documents; without it they are indexed for this call only. Rows
    that share an id are each checked against their own text, and rows without an id match nothing.
    """
    matched = _with_matches(
        documents.select("doc_id", "text"), benchmark, window_words, slop, index
    )
    by_window = matched.selectExpr("row.doc_id", "inline(matches)")
    return by_window.selectExpr(
        "doc_id", "explode(item_ids) AS item_id", "start_word", "n_words", "exact"
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    one_in: int = 20,
    index: DataFrame | None = None,
) -> DataFrame:
    """How much of each row is benchmark text, by the matches of :func:`phrase_matches`.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the words inside exact matches; ``item_ids`` and ``near_item_ids``, the
    sorted items with an exact match and those with proximity matches only; and ``contaminated``, which holds if at
    least one word in ``one_in`` is hit. Null and empty texts have no words and are clean, as is every text if the
    benchmark is empty. Repeated rows are repeated, repeated items count once, and other columns are ignored.
    """
    matched = _with_matches(
        documents.select("doc_id", "text"), benchmark, window_words, slop, index
    )
    exact_items = (
        "array_distinct(flatten(filter(matches, match -> match.exact).item_ids))"
    )
    counted = matched.select(
        "row.doc_id",
        _word_count().alias("n_words"),
        _hit_count().alias("n_hit"),
        F.expr(f"sort_array({exact_items}) AS item_ids"),
        F.expr(
            f"sort_array(array_except(flatten(matches.item_ids), {exact_items})) AS near_item_ids"
        ),
    )
    return counted.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), one_in)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    one_in: int = 20,
    index: DataFrame | None = None,
) -> DataFrame:
    """The rows, with all their columns, that :func:`contamination` finds clean."""
    matched = _with_matches(documents, benchmark, window_words, 0, index)
    clean = F.when(
        ~_is_contaminated(_hit_count(), _word_count(), one_in), F.array("row")
    )
    # A generator, unlike a filter, is not pushed below the projection, which would compute the matches repeatedly.
    return matched.select(F.inline(clean))


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: DataFrame | None,
) -> DataFrame:
    """Each document as a struct ``row``, with the array of its verified ``matches``."""
    with StagingPath(get_shared_folder(documents.sparkSession), "index-") as scratch:
        windows = scratch.hold(_build_benchmark_windows(benchmark, window_words))
        index = (
            scratch.hold(build_inverted_index(documents)) if index is None else index
        )
        places = _intersect_rarest_postings(index, windows, slop, scratch)
        starts = places.groupBy("doc_id", "window_id").agg(
            F.collect_set("start").alias("starts")
        )
        described = lookup_join(starts, windows, "window_id", how="inner")
        by_document = described.groupBy("doc_id").agg(
            F.expr("collect_list(struct(phrase, item_ids, starts)) AS found")
        )
        candidates = materialize(by_document, "candidates")

    near = f"""forall(sequence(0, size(window.phrase) - 1), offset ->
        exists(sequence({-slop}, {slop}), moved -> get(words, start + offset + moved) <=> window.phrase[offset]))"""
    verified = f"""flatten(transform(coalesce(found, array()), window ->
        transform(filter(window.starts, start -> {near}), start -> named_struct(
            'item_ids', window.item_ids,
            'start_word', start,
            'n_words', size(window.phrase),
            'exact', start >= 0 AND slice(words, greatest(start, 0) + 1, size(window.phrase)) = window.phrase))))"""
    rows = sparse_lookup(
        documents.select("doc_id", F.struct("*").alias("row")), candidates, "doc_id"
    )
    worded = rows.withColumn(
        "words", F.when(F.col("found").isNotNull(), _extract_words(F.col("row.text")))
    )
    return worded.select("row", F.expr(verified).alias("matches"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``phrase`` with the ``item_ids`` that hold it."""
    items = benchmark.select("item_id", _extract_words(F.col("text")).alias("words"))
    starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    phrases = items.filter("item_id IS NOT NULL AND size(words) > 0").selectExpr(
        "item_id",
        f"explode(transform({starts}, start -> slice(words, start, {window_words}))) AS phrase",
    )
    distinct = phrases.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    return distinct.withColumn("window_id", F.xxhash64("phrase"))


def _intersect_rarest_postings(
    index: DataFrame, windows: DataFrame, slop: int, scratch: StagingPath
) -> DataFrame:
    """``window_id``, ``doc_id`` and ``start`` wherever the two rarest words of a window stand as they do in it."""
    slots = windows.select(
        "window_id",
        F.posexplode(F.transform("phrase", _hash_term)).alias("offset", "term"),
    )
    terms = scratch.hold(slots.select("term").distinct())
    fits = max(terms.count(), windows.count()) <= BROADCAST_WORDS

    def postings_of(wanted: DataFrame) -> DataFrame:
        return lookup_join(
            index, F.broadcast(wanted) if fits else wanted, "term", how="inner"
        )

    frequencies = postings_of(terms).groupBy("term").count()
    counted = lookup_join(slots, frequencies, "term").fillna({"count": 0})
    by_rarity = counted.groupBy("window_id").agg(
        F.expr("sort_array(collect_list(struct(count, offset, term))) AS all")
    )
    probes = scratch.hold(
        by_rarity.filter("all[0].count > 0").selectExpr(
            "window_id", "all[0] AS rarest", "coalesce(get(all, 1), all[0]) AS second"
        )
    )

    def shifted_list(slot: str) -> DataFrame:
        found = postings_of(
            probes.select("window_id", f"{slot}.term", f"{slot}.offset")
        )
        return found.selectExpr("window_id", "doc_id", "position - offset AS start")

    # Starts within ``slop`` of each other meet in a zone, so the lists are joined by equality.
    zone = f"floor((start + {{}}) / {2 * slop + 1})".format
    rarest = shifted_list("rarest").withColumn(
        "zone", F.expr(f"explode(sequence({zone(-slop)}, {zone(slop)}))")
    )
    second = shifted_list("second").selectExpr(
        "window_id", "doc_id", f"{zone(0)} AS zone", "start AS second_start"
    )
    met = rarest.join(second, ["window_id", "doc_id", "zone"]).filter(
        f"abs(start - second_start) <= {slop}"
    )
    return met.select("window_id", "doc_id", "start")


def _hash_term(word: Column) -> Column:
    return F.hash(F.lower(word))


def _extract_words(text: Column) -> Column:
    lowered = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(WORD)).cast("bigint")


def _hit_count() -> Column:
    positions = (
        "match -> sequence(match.start_word, match.start_word + match.n_words - 1)"
    )
    hit = f"array_distinct(flatten(transform(filter(matches, match -> match.exact), {positions})))"
    return F.size(F.expr(hit)).cast("bigint")


def _is_contaminated(n_hit: Column, n_words: Column, one_in: int) -> Column:
    return (n_hit > 0) & (one_in * n_hit >= n_words)
