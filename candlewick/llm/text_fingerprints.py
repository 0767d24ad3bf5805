"""Document fingerprints (SimHash) and the search for near ones, from DataFrame operations only.

The terms of a text are its pairs of neighbouring words.  Every term's 128-bit
hash votes for or against each bit of the fingerprint with the weight of the
term, so texts that share most of their weight get fingerprints that differ in
few bits.

Votes are added up 64 bits at a time: four counters of 16 bits share one long
number, and a group holds no more terms than those counters can take.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import stored, whole_text
from candlewick.operators.sizing import with_positions

BITS = 128
#: Longer terms are rarer and weigh more, up to this weight.
HEAVIEST = 15
#: Terms added up in one group of 16-bit counters; the highest bit stays free, as it is the sign of the sum.
GROUP_TERMS = 32767 // HEAVIEST
_LANES = 0x0001000100010001


def _terms(text: Column) -> Column:
    """Pairs of neighbouring words as ``(word, after)``; the last word stands alone."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("after"))


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, 32 hexadecimal digits, for each row of ``texts``.

    ``keys`` must tell the rows apart; rows with equal keys count as one text.
    Upper and lower case are told apart.  A text without words has the
    fingerprint 0.  When ``texts`` is already partitioned by some of the keys,
    nothing is shuffled.
    """
    terms = texts.select(*keys, F.posexplode_outer(_terms(F.col(text))).alias("at", "term"))
    word, after = F.col("term.word"), F.col("term.after")
    length = F.length(word) + F.coalesce(F.length(after), F.lit(0))
    hashed = terms.select(
        *keys,
        F.floor(F.coalesce("at", F.lit(0)) / GROUP_TERMS).cast("int").alias("group"),
        F.xxhash64(word, after).alias("h0"),
        F.xxhash64(after, word, F.lit(1)).alias("h1"),
        F.when(word.isNull(), 0).otherwise(F.least(length, F.lit(HEAVIEST))).cast("long").alias("weight"),
    )
    lanes = [(h, i) for h in (0, 1) for i in range(16)]
    votes = hashed.groupBy(*keys, "group").agg(
        F.sum("weight").alias("weight"),
        *(F.sum(F.shiftrightunsigned(f"h{h}", i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"v{h}_{i}") for h, i in lanes),
    )
    # Bit i + 16 k of a hash was counted in lane k of sum i.
    bits = F.array(*(
        F.shiftrightunsigned(f"v{h}_{i}", 16 * k).bitwiseAND(F.lit(0xFFFF)) for h in (0, 1) for k in range(4) for i in range(16)
    ))
    grouped = votes.select(*keys, "weight", bits.alias("votes"))
    total = grouped.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *(F.sum(F.col("votes")[b]).alias(f"b{b}") for b in range(BITS))
    )
    return total.select(*keys, F.concat(*(_hex(range(b, b + 32)) for b in range(0, BITS, 32))).alias("fingerprint"))


def _hex(bits: range) -> Column:
    """Eight hexadecimal digits of 32 bits, each set if over half the weight voted for it."""
    value = reduce(
        lambda a, b: a + b,
        (F.when(2 * F.col(f"b{b}") > F.col("weight"), F.lit(1 << (b - bits[0]))).otherwise(F.lit(0)).cast("long") for b in bits),
    )
    return F.lower(F.lpad(F.hex(value), 8, "0"))


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def part(x: Column, i: int) -> Column:
        return F.conv(F.substring(x, i, 8), 16, 10).cast("long")

    return reduce(lambda x, y: x + y, (F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in (1, 9, 17, 25)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the term weights of two texts, 0 to 1: the angle follows the share of differing bits."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(3.141592653589793 / BITS)))


def near_fingerprints(queries: DataFrame, documents: DataFrame, radius: int = 3) -> DataFrame:
    """``(query, near)``: documents other than itself within ``radius`` bits of each query's fingerprint.

    Both tables hold ``doc_id`` and ``fingerprint``.  The fingerprint is cut into
    ``radius + 1`` blocks; whatever is near agrees on one of them, so there is a
    table for each block, with that block in front as its key.  A pair is counted
    in the first table that holds it.  Equal fingerprints are folded first, with
    their number.
    """
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 1)) for i in range(radius + 2)]
    blocks = F.array(*(F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])))

    def tables(df: DataFrame, name: str, *more: str) -> DataFrame:
        keyed = df.select(F.col("fingerprint").alias(name), *more, blocks.alias(f"{name}_blocks"))
        return keyed.select("*", F.posexplode(f"{name}_blocks").alias("table", "block"))

    asked = queries.select("fingerprint").distinct()
    held = documents.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.exists(
        F.arrays_zip(F.slice("a_blocks", F.lit(1), F.col("table")).alias("x"), F.slice("b_blocks", F.lit(1), F.col("table")).alias("y")),
        lambda pair: pair["x"] == pair["y"],
    )
    pairs = tables(asked, "a").join(tables(held, "b", "copies"), ["table", "block"]).filter(
        (differing_bits(F.col("a"), F.col("b")) <= radius) & ~earlier
    )
    counts = pairs.groupBy(F.col("a").alias("fingerprint")).agg(F.sum("copies").alias("near"))
    return queries.join(counts, "fingerprint").select(F.col("doc_id").alias("query"), (F.col("near") - 1).alias("near"))


def following_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, next_id)``: the document after each in descending ``doc_id``; the first follows the last."""
    sizes = stored(documents.groupBy("doc_id").agg(F.max(F.length(whole_text())).cast("long").alias("n_chars")), "neighbours")
    placed = stored(with_positions(sizes, ["doc_id"]), "neighbours")
    last = sizes.count()
    before = F.when(F.col("position") == 1, F.lit(last)).otherwise(F.col("position") - 1)
    following = placed.select(F.col("doc_id").alias("next_id"), F.col("position").alias("at"))
    return stored(placed.join(following, before == F.col("at")).select("doc_id", "n_chars", "next_id"), "neighbours")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and the same text with its last third overwritten.

    The last ``floor(n_chars / 3)`` code points give way to the first as many (or
    all) of the next document in descending ``doc_id``.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.  A
    null text counts as empty.  Equal rows give one row; where several texts
    share a ``doc_id``, each gives a row and one of them stands for the next text.
    """
    texts = documents.select("doc_id", whole_text().alias("text"))
    following = following_documents(documents)
    third = F.floor(F.col("n_chars") / 3).cast("int")
    # Only the piece that is needed travels from a document to the one before it.
    asked = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("into"), third.alias("third"))
    pieces = texts.join(asked, "doc_id").select(F.col("into").alias("doc_id"), F.expr("left(text, third)").alias("piece"))
    size = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), "piece")
    both = texts.join(pieces.dropDuplicates(["doc_id"]), "doc_id").select(
        "doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    versions = both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    prints = simhash(versions, ["doc_id", "n_chars", "edited_sha256", "version"])
    one = prints.groupBy("doc_id", "n_chars", "edited_sha256").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    one = stored(one, "text-fingerprints")
    of_next = one.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return one.join(following.select("doc_id", "next_id"), "doc_id").join(of_next, "next_id").select(
        *one.columns,
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
