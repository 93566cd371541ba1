"""Document fingerprints by SpotSigs, with built-in functions only.

A spot signature is a common word, the *anchor*, with a chain of the content words that follow it (Theobald, Siddharth
and Paepcke, SIGIR 2008). Common words are dense in prose and rare in menus and advertisements, so the set of
signatures describes what a page says and not what surrounds it. Sets are compared by their Jaccard similarity. That
cannot exceed the ratio of their lengths, so only sets in the same or neighbouring length classes are ever intersected.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.columns import quoted
from varve.operators.joins import lookup_join
from varve.storage import StagingPath, materialize, get_shared_folder

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# The commonest articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as be by for from has have in is it of that the this to was were with
    das dem den der die ein eine für ist mit nicht sind und von zu
    dans des du est et la le les pour que qui sont un une
    con de del el en es las lo los no para por se una y
    """.split())

# Prose has a chain per four or five words. With fewer than so many, or one per so many words, they describe no text.
MIN_CHAINS = 8
MAX_WORDS_PER_CHAIN = 20

# Keeps rounding in products such as 0.8 * 5 from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """How texts are fingerprinted and compared.

    Attributes:
        anchors: The common words, in lower case. Of several in a row, the last one starts the chain.
        chain_length: The number of content words in a signature; fewer at the end of a text.
        spot_distance: The step from one word of a chain to the next, in content words.
        threshold: The similarity from which texts are near copies.
    """

    anchors: Sequence[str] = ANCHORS
    chain_length: int = 2
    spot_distance: int = 1
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def signatures(self, text: Column) -> Column:
        """The sorted set of a text's signatures, as 48-bit hashes.

        In a text with too few chains, such as a title, a list or another language, every word is a signature as well.
        A text that is null or has no word has the empty set.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        return F.sort_array(F.array_distinct(_evaluate_once(words, self._hashes)))

    def length_class(self, length: Column) -> Column:
        """The partition of a set length. Near copies lie in the same partition or in neighbouring ones."""
        width = -math.log(self.threshold) + 1e-6
        return (
            F.when(length > 0, F.floor(F.log(length) / width)).otherwise(-2).cast("int")
        )

    def are_near_copies(self, a: Column, b: Column) -> Column:
        """Whether two sets reach the threshold. They are intersected only if their lengths allow it."""
        neighbours = (
            F.abs(self.length_class(F.size(a)) - self.length_class(F.size(b))) <= 1
        )
        shorter = F.least(F.size(a), F.size(b))
        longer = F.greatest(F.size(a), F.size(b))
        possible = neighbours & (shorter >= longer * (self.threshold - _TOLERANCE))
        return F.when(possible, jaccard(a, b) >= self.threshold).otherwise(False)

    def compare(self, rows: DataFrame, **others: str) -> DataFrame:
        """Fingerprint the ``text`` of every row, and compare it with the texts in the columns that ``others`` names.

        Adds ``fingerprint`` (the signatures in hex) and ``length_class``, and for each keyword ``x`` the columns
        ``x_fingerprint``, ``near_x`` (the similarity) and ``x_is_near_copy``. Columns of these names are replaced,
        and all others are carried along. Rows are handled one by one, so repeated ones stay and no rows give none.
        """
        sets = [
            self.signatures(F.col(column)).alias(f"of_{name}")
            for name, column in others.items()
        ]
        signed = rows.select(
            F.struct("*").alias("row"),
            self.signatures(F.col("text")).alias("own"),
            *sets,
        )
        own = F.col("own")
        added = {
            "fingerprint": _to_hex(own),
            "length_class": self.length_class(F.size(own)),
        }
        for name in others:
            other = F.col(f"of_{name}")
            added[f"{name}_fingerprint"] = _to_hex(other)
            added[f"near_{name}"] = jaccard(own, other)
            added[f"{name}_is_near_copy"] = self.are_near_copies(own, other)
        carried = [f"row.{quoted(name)}" for name in rows.columns if name not in added]
        both = signed.select(
            "row",
            F.struct(*(column.alias(name) for name, column in added.items())).alias(
                "added"
            ),
        )
        return both.select(F.struct(*carried).alias("row"), "added").select(
            "row.*", "added.*"
        )

    def links(self, documents: DataFrame) -> DataFrame:
        """Pairs of near copies, ``doc_id`` above ``other_id``, that connect whatever all such pairs connect.

        Documents with equal sets link to the first of them, null and wordless texts included. The others meet in a
        bucket if they share a length class and one of their rarest signatures, as near copies must. All in a bucket are
        compared with its first document, which gathers a crowd of near copies in one step; only documents that this
        leaves in different groups are then compared with each other. Rows without an id are ignored, and of the sets
        under one id the greatest counts.
        """
        signed = documents.filter("doc_id IS NOT NULL").select(
            "doc_id", self.signatures(F.col("text")).alias("set")
        )
        with StagingPath(
            get_shared_folder(documents.sparkSession), "spotsigs-"
        ) as scratch:
            digest = F.sha2(F.col("set").cast("string"), 256)
            signed = scratch.hold(
                signed.groupBy("doc_id")
                .agg(F.max("set").alias("set"))
                .withColumn("digest", digest)
            )
            originals = signed.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
            copies = scratch.hold(
                lookup_join(signed.drop("set"), originals, "digest").select(
                    "doc_id", "other_id"
                )
            )
            sets = scratch.hold(
                signed.drop("digest").join(
                    copies.filter("doc_id = other_id"), "doc_id", "left_semi"
                )
            )

            entries = scratch.hold(self._bucket_entries(sets))
            firsts = entries.groupBy("bucket").agg(F.min("doc_id").alias("other_id"))
            entries = scratch.hold(lookup_join(entries, firsts, "bucket"))
            stars = scratch.hold(self._verified(entries, sets))

            groups = stars.groupBy("doc_id").agg(F.min("other_id").alias("group"))
            grouped = lookup_join(entries, groups, "doc_id").selectExpr(
                "bucket", "doc_id", "nvl(group, doc_id) AS group"
            )
            bridges = self._verified(_pairs_across_groups(scratch.hold(grouped)), sets)
            return materialize(
                copies.filter("doc_id > other_id")
                .union(stars)
                .union(bridges)
                .distinct(),
                "links",
            )

    def _hashes(self, words: Column) -> Column:
        def chains(content: Column) -> Column:
            def chain(position: Column, number: Column) -> Column:
                follows_anchor = position > F.coalesce(
                    F.get(content, number - 1) + 1, F.lit(0)
                )
                spots = (
                    number + self.spot_distance * step - 1
                    for step in range(1, self.chain_length + 1)
                )
                links = (F.get(words, F.get(content, spot)) for spot in spots)
                return F.when(
                    follows_anchor, _hash_words(F.get(words, position - 1), *links)
                )

            return F.array_compact(F.transform(content, chain))

        def enough(found: Column) -> Column:
            too_few = F.size(found) < F.greatest(
                F.lit(MIN_CHAINS), F.size(words) / MAX_WORDS_PER_CHAIN
            )
            single_words = F.transform(words, lambda word: _hash_words(F.lit(0), word))
            return F.when(too_few, F.concat(found, single_words)).otherwise(found)

        positions = F.transform(
            words, lambda word, position: F.when(~word.isin(*self.anchors), position)
        )
        return _evaluate_once(
            _evaluate_once(F.array_compact(positions), chains), enough
        )

    def _bucket_entries(self, sets: DataFrame) -> DataFrame:
        """The buckets of each set: its own and the next length class, with each signature of its rarest few."""
        held = sets.select(
            "doc_id", F.size("set").alias("length"), F.explode("set").alias("signature")
        )
        shared = lookup_join(
            held,
            held.groupBy("signature").count().filter("count > 1"),
            "signature",
            how="inner",
        )
        by_rarity = shared.groupBy("doc_id", "length").agg(
            F.expr(
                "sort_array(collect_list(struct(count, signature))).signature AS shared"
            )
        )
        # A near copy has ``overlap`` of the shared signatures, and so one that is not among the last ``overlap - 1``.
        overlap = F.ceil(F.col("length") * (self.threshold - _TOLERANCE)).cast("int")
        rarest = F.slice(
            "shared", 1, F.greatest(F.size("shared") - overlap + 1, F.lit(0))
        )
        own_class = self.length_class(F.col("length"))
        probes = by_rarity.select(
            "doc_id", own_class.alias("own_class"), F.explode(rarest).alias("signature")
        )
        buckets = (
            "array(xxhash64(signature, own_class), xxhash64(signature, own_class + 1))"
        )
        return probes.selectExpr("doc_id", f"explode({buckets}) AS bucket")

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        distinct = (
            pairs.filter("doc_id > other_id").select("doc_id", "other_id").distinct()
        )
        both = lookup_join(
            lookup_join(distinct, sets, "doc_id"),
            sets.withColumnRenamed("set", "other"),
            "other_id",
            "doc_id",
        )
        return both.filter(self.are_near_copies(F.col("set"), F.col("other"))).select(
            "doc_id", "other_id"
        )


def jaccard(a: Column, b: Column) -> Column:
    """The share of two sets' signatures that both have; 1 if neither has any."""
    total = F.size(a) + F.size(b)
    return _evaluate_once(
        F.size(F.array_intersect(a, b)),
        lambda both: F.when(total > 0, both / (total - both)).otherwise(1.0),
    )


def _pairs_across_groups(entries: DataFrame) -> DataFrame:
    """The pairs in a bucket whose groups differ. Groups are paired first, so pairs inside a group are never formed."""
    groups = entries.select("bucket", "group").distinct()
    meetings = groups.join(groups.toDF("bucket", "other_group"), "bucket").filter(
        "group > other_group"
    )
    pairs = meetings.join(entries, ["bucket", "group"]).join(
        entries.toDF("bucket", "other", "other_group"), ["bucket", "other_group"]
    )
    return pairs.selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other_id"
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row; inside a lambda it would be computed per element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _hash_words(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 16)


def _to_hex(signatures: Column) -> Column:
    return F.lower(
        F.array_join(F.transform(signatures, lambda signature: F.hex(signature)), " ")
    )
