"""Document fingerprints that estimate how alike two texts are.

One-permutation MinHash: every five-word shingle is hashed once, the top bits
of the hash pick one of 256 bins, and each bin keeps its least hash. An empty
bin borrows from bins drawn by a hash of its number and the attempt, the same
ones for every document, until one is filled. Only four low-order bits of a
bin are stored, one hexadecimal digit each; the estimate takes out the chance
that unlike bins agree in them.

Only DataFrame functions run here. Cases: texts of fewer than five words are one
shingle. Null, empty and wordless texts have a fingerprint of dashes, like each
other in full and unlike any other.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
SHINGLE_WORDS = 5
# Factor and offset of the multiply-shift hash that draws a bin, one pair for each attempt.
DRAWS = [(xxhash.xxh32_intdigest(b"factor", a) | 1, xxhash.xxh32_intdigest(b"offset", a)) for a in range(12)]
EMPTY = "-"
REST = (1 << 56) - 1  # the bits of a hash below those that pick its bin
BIN_ENDS = [(n << 56) | REST for n in range(-BINS // 2, BINS // 2)]
CHANCE = 1 / 16


def split_words(text: Column) -> Column:
    """Words between white space."""
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def later(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def joined(values: str, other: str, by: int) -> Column:
    """Hash of each entry of ``values`` with the entry of ``other`` that is ``by`` places further on."""
    further = F.slice(other, by + 1, F.greatest(F.size(other) - by, F.lit(0)))
    return F.zip_with(values, further, lambda a, b: F.xxhash64(a, b))


def with_bin_ends(hashes: str, words: str) -> Column:
    """Hashes of whole shingles, sorted together with the greatest number of every bin."""
    whole = F.when(F.size(words) > 0, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))).otherwise(0)
    return F.sort_array(F.concat(F.slice(hashes, 1, whole), F.array(*[F.lit(n) for n in BIN_ENDS])))


def least_of_bins(ordered: str) -> Column:
    """The least hash of every bin, null for empty ones; the hashes of a bin lie side by side."""
    previous = F.concat(F.array(F.lit(0).cast("bigint")), ordered)
    first = F.filter(F.zip_with(ordered, previous, lambda h, p: F.when(F.shiftright(h.bitwiseXOR(p), 56) != 0, h)), F.isnotnull)
    return F.transform(first, lambda h: F.when(h.bitwiseAND(F.lit(REST)) != REST, h))


def densified(bins: str, filled: str) -> Column:
    """Fill each empty bin from the first filled one among those drawn for it.

    If all draws miss, as they do in short texts, it is the filled bin whose
    hash is least when hashed with the number of the empty one.
    """

    def drawn(i: Column, attempt: int) -> Column:
        factor, offset = DRAWS[attempt]
        return F.get(bins, F.shiftright(i.cast("bigint") * F.lit(factor) + F.lit(offset), 24).bitwiseAND(F.lit(BINS - 1)).cast("int"))

    def fill(h: Column, i: Column) -> Column:
        ranked = F.transform(filled, lambda b: F.struct(F.xxhash64(i, b).alias("rank"), b.alias("hash")))
        return F.coalesce(h, *[drawn(i, a) for a in range(len(DRAWS))], F.array_min(ranked)["hash"])

    return F.when(F.size(filled) > 0, F.transform(bins, fill))


def packed(bins: str) -> Column:
    """One of the twelve low hexadecimal digits of each bin, taken in turn, so that borrowed hashes say more."""
    digits = F.transform(bins, lambda h, i: F.substring(F.hex(h), -1 - i % 12, F.lit(1)))
    return F.coalesce(F.lower(F.array_join(digits, "")), F.repeat(F.lit(EMPTY), BINS))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of column ``text`` as column ``name``: 256 hexadecimal digits."""
    words, step, filled = f"{name}_words_", f"{name}_step_", f"{name}_filled_"
    out = df.withColumn(words, split_words(F.coalesce(F.col(text), F.lit(""))))
    out = out.withColumn(step, joined(words, words, 1)).withColumn(step, joined(step, step, 2)).withColumn(step, joined(step, words, 4))
    out = out.withColumn(step, with_bin_ends(step, words)).withColumn(step, least_of_bins(step))
    out = out.withColumn(filled, F.array_compact(step)).withColumn(step, densified(step, filled))
    return out.withColumn(name, packed(step)).drop(words, step, filled)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints."""
    alike = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y)
    share = F.size(F.filter(alike, lambda same: same)) / BINS
    return F.greatest((share - CHANCE) / (1 - CHANCE), F.lit(0.0))
