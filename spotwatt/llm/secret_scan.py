"""Finding credentials in text, in DataFrame operations only.

Three fixed rules find secrets of known shape. Beyond them, every long token is scored by two first-order character
Markov models, one of random strings and one of ordinary identifiers, and reported if the first explains it much
better. The scan is a single projection: it has no shuffle and also works on a stream.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    floor,
    get,
    initcap,
    instr,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spotwatt.llm.corpus import (
    DOC_ID,
    TEXT,
    bounded_sample,
    array_literal,
    draw,
    select_texts,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_VALUE_LENGTH = 6

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_=-]"
# State 0 is the start of a token, and state n is the n-th character of the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
# This share of each transition's probability comes from the classes of its characters, so none is impossible.
_CLASS_SHARE = 0.1

# Words that programmers often build names from, so that code is ordinary even to a model of a corpus without any.
_CODE_WORDS = """
    abstract access account action adapter add address application array async attribute auth background block body
    buffer build button cache callback change check child class click client close code column command component
    config connection content context controller copy count create current customer data database default delete
    description device directory display document download element empty enable environment error event exception
    execute factory field file filter find first format function get global group handler header height helper
    image index information input instance interface item job key label language layout length level library limit
    line link list load local lock log manager map maximum memory message method minimum model module name network
    next node number object offset option order output package page parameter parent parse path policy position
    process product project property provider public query queue read record remove report request resource
    response result row save schedule search security select server service session set settings size source start
    state status stream string style system table target task test text thread time type update user validate value
    version view width window with worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """For every pair of states, log2 of its probability in random strings over that in ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, max_samples: int = 200_000) -> "RandomnessModel":
        """Fit both models to at most ``max_samples`` rows of ``sample`` and ``is_random``. Null rows teach nothing."""
        usable = samples.select("sample", col("is_random").cast("int")).dropna()
        chosen = bounded_sample(usable, draw("sample"), max_samples)
        steps = chosen.select(
            "is_random", explode(_transition_indices(col("sample"))).alias("transition")
        )
        counts = np.zeros((2, _NUM_STATES * _NUM_STATES))
        for is_random, transition, count in (
            steps.groupBy("is_random", "transition").count().collect()
        ):
            counts[is_random, transition] = count
        ordinary, random = (
            _smoothed_transition_probabilities(table.reshape(_NUM_STATES, _NUM_STATES))
            for table in counts
        )
        return cls(tuple(np.log2(random / ordinary).ravel().round(4).tolist()))

    def evidence(self, token: Column) -> Column:
        """The token's log-likelihood ratio in bits. Above 0 it looks more random than ordinary."""
        ratios = array_literal(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda bits, transition: bits + get(ratios, transition),
        )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    shortest_token: int = 16,
    min_bits: float = 16.0,
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: each span's ``kind``, ``start`` and exclusive ``end`` in code points.

    A span is the whole match of a rule, or a whole token of at least ``shortest_token`` characters for which the
    model has ``min_bits`` of evidence. Spans of different kinds may overlap; they are ordered by start, then rules
    before the model. Null and empty texts have none, and repeated rows and null ids are passed through.
    """

    def long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    text = col(TEXT)
    found = concat(
        _find_match_spans(text, 0, ASSIGNMENT_PATTERN, long_value),
        _find_match_spans(text, 1, ACCESS_KEY_PATTERN, lambda _: lit(True)),
        _find_match_spans(text, 2, HEX_PATTERN, lambda _: lit(True)),
        _find_match_spans(
            text,
            3,
            f"{_TOKEN_CHARACTER}{{{shortest_token},}}",
            lambda token: model.evidence(token) >= min_bits,
        ),
    )
    kinds = lit([*RULE_KINDS, MODEL_KIND])
    named = transform(
        sort_array(found),
        lambda span: struct(
            get(kinds, span.kind).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return select_texts(documents).select(DOC_ID, named.alias("spans"))


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 500, per_source: int = 10_000
) -> DataFrame:
    """Training samples for those who have no hand-labelled ones, up to ``per_source`` from each of three sources.

    Random strings are digests in the usual encodings of keys. Ordinary identifiers are written in the usual naming
    styles, from common programming words and from the words of at most ``max_documents`` documents.
    """
    numbers = documents.sparkSession.range(per_source, numPartitions=1)
    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    picks = [
        get(vocabulary, pmod(F.hash("id", lit(n)), lit(len(_CODE_WORDS))))
        for n in range(3)
    ]
    from_code = numbers.select(concat_ws(" ", *picks).alias("phrase"))

    chosen = bounded_sample(select_texts(documents), draw(DOC_ID), max_documents)
    phrases = regexp_extract_all(
        TEXT, lit(r"(?<!\S)[A-Za-z][a-z]*+(?: [a-z]++){2}(?![^\s.,])"), 0
    )
    from_corpus = (
        chosen.select(explode(phrases).alias("phrase"))
        .orderBy(draw("phrase"))
        .limit(per_source)
    )

    ordinary = from_code.union(from_corpus).select(
        _as_identifier(col("phrase")).alias("sample")
    )
    random = numbers.select(_random_string(col("id")).alias("sample"))
    return ordinary.withColumn("is_random", lit(False)).union(
        random.withColumn("is_random", lit(True))
    )


def _as_identifier(phrase: Column) -> Column:
    def joined(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = pmod(xxhash64(phrase), lit(10**16)).cast("string")
    styles = [
        *(joined(phrase, separator) for separator in ("", "_", "-", "/")),
        *(joined(upper(phrase), separator) for separator in ("", "_")),
        *(joined(initcap(phrase), separator) for separator in ("", "-")),
        concat(joined(initcap(phrase), ""), right(number, lit(2))),
        concat_ws("=", joined(phrase, "_"), right(number, lit(4))),
        number,
        regexp_replace(number, r"(\d{4})\B", "$1-"),
        repeat(
            _choose_by_hash([lit(mark) for mark in _CHARACTER_CLASSES[-1]], number), 12
        ),
    ]
    return _choose_by_hash(styles, phrase)


def _random_string(seed: Column) -> Column:
    digest = left(sha2(seed.cast("string"), 256), lit(48))
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    styles = [
        digest,
        upper(digest),
        base64,
        url_safe,
        base62,
        upper(base62),
        lower(base62),
    ]
    return _choose_by_hash(styles, seed)


def _choose_by_hash(choices: list[Column], key: Column) -> Column:
    return elt(pmod(F.hash(key), lit(len(choices))) + 1, *choices)


def _smoothed_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Transition probabilities, mixed with those between lower case, upper case, digits and punctuation."""
    sizes = np.array([1, *map(len, _CHARACTER_CLASSES)])
    members = np.repeat(np.eye(len(sizes)), sizes, axis=0)
    between_classes = members.T @ counts @ members + sizes
    by_class = (
        members
        @ (between_classes / between_classes.sum(axis=1, keepdims=True) / sizes)
        @ members.T
    )
    observed = (counts + by_class) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _CLASS_SHARE) * observed + _CLASS_SHARE * by_class


def _transition_indices(token: Column) -> Column:
    """For each character, the number of the pair that it forms with the one before."""
    states = transform(
        split(token, ""), lambda character: instr(lit(_ALPHABET), character)
    )
    return _evaluate_once(
        states,
        lambda known: transform(
            known,
            lambda state, n: coalesce(get(known, n - 1), lit(0)) * _NUM_STATES + state,
        ),
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """Where the accepted ones among the leftmost non-overlapping matches lie.

    No function gives the positions of all matches, so they are summed from the lengths of the matches and of the
    gaps between them. That second look at the text is taken only if some match is accepted.
    """

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )

        def span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(kind).alias("kind"),
                end.alias("end"),
            )
            return when(accept(match), struct(*fields))

        accepted = F.filter(
            zip_with(matches, ends, span), lambda found: found.isNotNull()
        )
        return when(exists(matches, accept), accepted).otherwise(array())

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums. Each pass adds the sums from twice as far back, so n numbers cost n log n."""

    def doubled(known: Column) -> Column:
        passes = sequence(lit(0), floor(log2(size(known) + 1)).cast("int"))
        reaches = transform(passes, lambda power: F.pow(2, power).cast("int"))
        return aggregate(
            reaches,
            known,
            lambda sums, reach: transform(
                sums, lambda own, n: own + coalesce(get(sums, n - reach), lit(0))
            ),
        )

    return _evaluate_once(numbers, doubled)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Inside an array function it would be evaluated again for every element."""
    return transform(array(value), body)[0]
