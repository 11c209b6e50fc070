"""Toxicity scores from a weighted lexicon of word stems.

Texts are folded first: accents, look-alike letters of other scripts and digits
written for letters become one plain letter, so a disguised word still matches.
One Aho-Corasick pass finds all stems of the lexicon at the starts of words.  Hits inside
exception phrases do not count, and a text is allowed the hits that a harmless
text of its length would hold.
"""

from __future__ import annotations

import functools
import pickle
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField

from quarry.llm.arrays import LAST_CODE, append_columns, code_points
from quarry.llm.sampling import labelled_sample
from quarry.sources import read_table

#: Letters of other scripts, digits and signs that are written for a Latin letter.  "l" itself
#: folds to "i", because 1, | and ! stand for either.
LOOKALIKES = {
    "a": "4@аαɑ",
    "b": "8вβ",
    "c": "сϲ¢",
    "d": "ԁ",
    "e": "3еєε€",
    "g": "9ɡ",
    "h": "һн",
    "i": "1!|lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "ηп",
    "o": "0оοσ",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7+тτ",
    "u": "υц",
    "v": "ν",
    "w": "ѡω",
    "x": "хχ×",
    "y": "уγ",
    "z": "2",
}
#: A text counts as toxic from this score on.
TOXIC_FROM = 0.7


@functools.cache
def fold_table() -> np.ndarray:
    """Per code point the plain letter it is read as; everything that is no letter is a blank."""
    table = np.full(LAST_CODE + 1, ord(" "), dtype=np.uint32)
    plain = {sign: letter for letter, signs in LOOKALIKES.items() for sign in signs}
    for code in range(LAST_CODE):
        char = chr(code)
        if char.isalpha():
            base = unicodedata.normalize("NFKD", char)[0].lower()
            base = base if len(base) == 1 else char
            table[code] = ord(plain.get(base, base))
        elif char in plain:
            table[code] = ord(plain[char])
    return table


def fold(texts: pa.Array) -> list[str]:
    """Each whole text folded, with one blank before and after it (null: empty)."""
    codes, offsets = code_points(texts)
    letters = fold_table()[np.minimum(codes, np.uint32(LAST_CODE))].tobytes().decode("utf-32-le")
    return [f" {letters[start:stop]} " for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def fold_phrase(phrase: str) -> str:
    return " ".join(fold(pa.array([phrase]))[0].split())


@dataclass
class Lexicon:
    """Stems with their weights, phrases in which they are harmless, and harmless weight per character."""

    stems: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    allowance: float = 0.0
    half_point: float = 1.5

    def matcher(self) -> ahocorasick.Automaton | None:
        """Stems and exceptions begin at a word start; None for an empty lexicon."""
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def weight_in(text: str, matcher: ahocorasick.Automaton | None) -> float:
    """Weight of all stems in a folded text that lie in no exception phrase; a word counts by its longest stem."""
    if matcher is None:
        return 0.0
    hits: dict[int, tuple[int, float]] = {}
    excused = []
    for end, (length, weight) in matcher.iter(text):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        elif length > hits.get(start, (0, 0.0))[0]:
            hits[start] = (length, weight)
    return sum(weight for start, (_, weight) in hits.items()
               if not any(first <= start <= last for first, last in excused))


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic",
          least_weight: float = 2.5, least_uses: int = 4, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn a lexicon from a bounded sample of labelled texts; null texts and labels teach nothing.

    A stem is the first 4 to 8 letters of a word.  It is counted once for each
    word that stands before it, so copied passages do not add up.  Its weight is the
    logarithm of how much more often toxic texts use it.  Stems of ``least_weight``
    or more enter the lexicon, and longer stems under them whose weight differs by 1 or more.
    ``exceptions`` are phrases in which the stems are harmless.
    """
    sample = (labelled.select(F.col(text).alias("text"), (F.col(toxic) > 0).alias("toxic"))
              .where("text is not null and toxic is not null"))
    folded = append_columns(sample, "text", [StructField("folded", StringType())],
                            lambda slices: ([pa.array(fold(texts))] for texts in slices)).select("toxic", "folded")
    words = folded.select("toxic", F.split(F.trim("folded"), " +").alias("words"))
    uses = (words.select("toxic", F.explode(F.arrays_zip(
                F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))).alias("use"))
            .where(F.length("use.word") >= 4).select("toxic", "use.before", "use.word").distinct())
    stems = uses.select("toxic", "before", F.explode(F.expr(
        "transform(sequence(4, least(8, length(word))), n -> left(word, n))")).alias("stem")).distinct()
    counts = stems.groupBy("stem").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    totals = uses.groupBy().agg(F.count_if("toxic").alias("all_bad"), F.count_if(~F.col("toxic")).alias("all_good"))
    weight = F.log((F.col("bad") / F.col("all_bad")) / ((F.col("good") + 2) / (F.col("all_good") + 2)))
    # At most a few thousand stems stand out in a sample of this size.
    weighed = counts.join(F.broadcast(totals)).select("stem", "bad", "good", weight.alias("weight"))
    chosen = {r.stem: r.weight for r in weighed.where(
        (F.col("bad") >= least_uses) & (F.col("weight") >= least_weight)).collect()}
    under = {r.stem: max(r.weight, 0.0) if r.bad else 0.0 for r in weighed.where(
        (F.col("good") >= least_uses) & (F.coalesce("weight", F.lit(0.0)) < least_weight)
        & F.expr("left(stem, 4)").isin([s for s in chosen if len(s) == 4])).collect()}
    stems: dict[str, float] = {}
    for stem, value in sorted((chosen | under).items(), key=lambda item: len(item[0])):
        parent = next((stems[stem[:n]] for n in range(len(stem) - 1, 3, -1) if stem[:n] in stems), 0.0)
        if abs(value - parent) >= 1:
            stems[stem] = value
    lexicon = Lexicon(stems, sorted({fold_phrase(phrase) for phrase in exceptions}))
    usual = weigh(folded.where(~F.col("toxic")), lexicon, "folded").agg(
        F.sum("weight").alias("weight"), F.sum("length").alias("length")).first()
    lexicon.allowance = (usual.weight or 0.0) / max(usual.length or 0, 1)
    return lexicon


def weigh(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add the lexicon ``weight`` found in each whole text and the text's ``length`` in characters."""
    shared = df.sparkSession.sparkContext.broadcast(pickle.dumps(lexicon))

    def compute(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        matcher = pickle.loads(shared.value).matcher()
        for texts in slices:
            folded = fold(texts)
            yield [pa.array([float(weight_in(t, matcher)) for t in folded], pa.float64()),
                   pa.array([len(t) - 2 for t in folded], pa.int32())]

    return append_columns(df, text, [StructField("weight", DoubleType()), StructField("length", IntegerType())],
                          compute)


def score(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more toxic) and ``predicted`` (1 from a score of 0.7 on).

    The score is x / (x + h), where x is the weight found beyond the allowance for the
    text's length and h the lexicon's half point.  Null and empty texts score 0.
    """
    excess = F.greatest(F.lit(0.0), F.col("weight") - F.col("length") * F.lit(float(lexicon.allowance)))
    value = excess / (excess + F.lit(float(lexicon.half_point)))
    return (weigh(df, lexicon, text).withColumn("score", value)
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")).drop("weight", "length"))


def toxicity_scores(spark: SparkSession, data_dir: str, per_label: int = 3000) -> DataFrame:
    """The toxicity of every document, learned from the labels of the two thirds that are not held out.

    At most ``per_label`` toxic and as many harmless documents teach the lexicon.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn(documents.join(labelled_sample(spark, data_dir, "toxic", per_label, held_out), "doc_id"))
    return score(documents.withColumn("held_out", held_out), lexicon).drop("text")
