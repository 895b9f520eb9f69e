"""Near-duplicate documents by SimHash fingerprints and an exact tiled comparison.

A fingerprint's four 16-bit parts have population counts of their own, and two
fingerprints that differ in ``r`` bits differ by at most ``r`` in the sum of
these counts' distances. Fingerprints are therefore sorted into tiles by their
four counts. Only tiles within the radius of each other are compared, bit by
bit with exclusive-or, so no link is missed and most tile pairs are skipped.
Tiles are cut into pieces of bounded size, and equal fingerprints are compared
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.components import linked_groups
from casebook.llm.storage import stored

PARTS, PART_BITS, COUNT_BITS = 4, 16, 5
LOWER_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PIECE = 4096


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(8192, len(hashes), 8192)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long holding the 64 bits) of every document; NULL text is empty."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(compute, f"doc_id {kind}, fingerprint long")


def tile_steps(radius: int) -> list[int]:
    """Differences between the keys of tiles within ``radius``, one of each opposite pair, zero left out."""
    steps = []
    for step in product(range(-radius, radius + 1), repeat=PARTS):
        if 0 < sum(map(abs, step)) <= radius and next(x for x in step if x) > 0:
            steps.append(sum(x << (COUNT_BITS * i) for i, x in enumerate(step)))
    return steps


def local_links(home: np.ndarray, guests: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links among ``home`` and between ``home`` and ``guests``, reduced to a spanning forest."""
    everyone = np.concatenate([home, guests])
    bits = everyone.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    parent = list(range(len(everyone)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    kept = []
    for start in range(0, len(home), 256):
        near = np.bitwise_count(bits[start:min(start + 256, len(home)), None] ^ bits[None, start:]) <= radius
        for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
            a, b = root(start + i), root(start + j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                kept.append((int(everyone[start + i]), int(everyone[start + j])))
    return kept


def fingerprint_links(distinct: DataFrame, radius: int = 2, piece: int = PIECE) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fingerprint``'s values within ``radius`` bits.

    ``distinct`` holds each fingerprint once. The result connects the same
    groups as all pairs within the radius do, without listing all pairs.
    """
    value = F.col("fingerprint")
    counts = [F.bit_count(F.shiftrightunsigned(value, PART_BITS * i).bitwiseAND(2 ** PART_BITS - 1)).cast("int")
              for i in range(PARTS)]
    tile = sum((F.shiftleft(c, COUNT_BITS * i) for i, c in enumerate(counts)), F.lit(0))
    placed = distinct.select("fingerprint", tile.alias("tile"))
    # At most 17 ** 4 tiles exist, however many fingerprints there are.
    sizes = stored(placed.groupBy("tile").agg(F.count(F.lit(1)).alias("size")), "tiles")
    steps = tile_steps(radius)
    reach = (sizes.select(F.explode(F.array(*[F.col("tile") + F.lit(s) for s in steps])).alias("tile"), "size")
             .groupBy("tile").agg(F.sum("size").alias("guests")))
    pieces = sizes.join(reach, "tile", "left").select(
        "tile", F.ceil(F.col("size") / piece).cast("int").alias("home_pieces"),
        F.greatest(F.ceil(F.coalesce("guests", F.lit(0)) / (4 * piece)), F.lit(1)).cast("int").alias("guest_pieces"))
    pieces = stored(pieces, "pieces")
    mixed = F.xxhash64("fingerprint")

    # Visits from 0 on bring guests of nearby tiles; visit -j brings piece j of the same tile to an earlier piece.
    own = placed.join(F.broadcast(pieces), "tile").withColumn("at", F.pmod(mixed, F.col("home_pieces")).cast("int"))
    home = own.select("tile", F.col("at").alias("home_piece"),
                      F.explode(F.concat(F.sequence(F.lit(0), F.col("guest_pieces") - 1),
                                         F.filter(F.sequence(1 - F.col("home_pieces"), F.lit(0)),
                                                  lambda visit: visit < -F.col("at")))).alias("visit"),
                      "fingerprint", F.lit(True).alias("home"))
    inside = own.where("at > 0").select("tile", F.explode(F.sequence(F.lit(0), F.col("at") - 1)).alias("home_piece"),
                                        (-F.col("at")).alias("visit"), "fingerprint", F.lit(False).alias("home"))
    outside = (placed.select(F.explode(F.array(*[F.col("tile") + F.lit(s) for s in steps])).alias("tile"), "fingerprint")
               .join(F.broadcast(pieces), "tile")
               .select("tile", F.explode(F.sequence(F.lit(0), F.col("home_pieces") - 1)).alias("home_piece"),
                       F.pmod(mixed, F.col("guest_pieces")).cast("int").alias("visit"), "fingerprint",
                       F.lit(False).alias("home")))
    meetings = (home.unionByName(inside).unionByName(outside)
                .groupBy("tile", "home_piece", "visit")
                .agg(F.collect_list(F.when(F.col("home"), F.col("fingerprint"))).alias("hosts"),
                     F.collect_list(F.when(~F.col("home"), F.col("fingerprint"))).alias("guests"))
                .where((F.size("hosts") > 0) & (F.size("hosts") + F.size("guests") > 1)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for hosts, guests in zip(batch["hosts"], batch["guests"]):
                found += local_links(np.asarray(hosts, dtype=np.int64), np.asarray(guests, dtype=np.int64), radius)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meetings.select("hosts", "guests").mapInPandas(compare, "a long, b long")


def grouped_fingerprints(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """Each fingerprint of ``marked`` once, with the aggregate ``first`` of its rows and the ``group`` it is linked to."""
    distinct = stored(marked.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = linked_groups(fingerprint_links(distinct, radius))
    return distinct.join(groups, distinct["fingerprint"] == groups["id"], "left").select(
        *distinct.columns, F.coalesce("group", "fingerprint").alias("group"))


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def keep_first_of_each(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest id, then of the smallest text hash.

    Rows are chosen one by one, so two texts under one id are judged apart, and
    rows without an id, which come last, are compared like any other.
    """
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    mark, number = unused_name(documents, "fingerprint_"), unused_name(documents, "row_")
    marked = stored(documents.withColumns({mark: compute(F.coalesce("text", F.lit(""))),
                                           number: F.monotonically_increasing_id()}), "marked-documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), number)
    rows = marked.select(F.col(mark).alias("fingerprint"), order.alias("row"))
    grouped = grouped_fingerprints(rows, F.min("row").alias("first"), radius)
    chosen = stored(grouped.groupBy("group").agg(F.min("first").alias("first")).select(f"first.{number}"), "chosen-rows")
    return marked.join(chosen, number, "left_semi").select(*documents.columns)


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints link at ``radius`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links. Texts
    without words (NULL, empty, white space) have fingerprint zero and link
    like any other. Repeated rows give repeated results; a group whose ids are
    all NULL has a NULL component.
    """
    marked = stored(fingerprints(documents, shingle_words, id_column, text_column), "fingerprints")
    grouped = grouped_fingerprints(marked, F.min("doc_id").alias("first_id"), radius)
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "group").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
