"""Personal data: identifiers of known formats, and others learned from the words around them.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers are found by their formats. They are
the seeds of a bootstrap in the manner of Snowball (Agichtein and Gravano, 2000): their contexts become patterns, a
pattern is as good as the values that it matches, and a value is as good as the patterns that match it. That finds
what no format covers, such as a local number after "call me on". A table of known values seeds further kinds, such
as access tokens or staff numbers. A corpus without telling contexts adds nothing.
Everything runs on built-in functions, in time linear in the text.

Places count code points from 0, and ends are exclusive. A null or empty text has no spans. A value that two kinds
claim with equal confidence goes to the later kind in the alphabet. Other odd rows are read as ``corpus`` says.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, let, literal, string_array
from postsieve.llm.corpus import stored, select_texts
from postsieve.scale.joins import JoinSide, lookup

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = "if(place % 2 = 0, int(digit), int(digit) * 2 - if(int(digit) > 4, 9, 0))"
_LUHN_TERMS = f"transform(regexp_extract_all(reverse(value), '[0-9]', 0), (digit, place) -> {_LUHN_TERM})"

# Each kind's pattern, and the SQL test that a match must pass. Quantifiers are possessive, and no match is tried
# inside a run that has already failed, so that long texts cost neither stack nor quadratic time.
FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9]){15,}+",
        f"length({_DIGITS}) <= 19 AND aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 8 AND length({_DIGITS}) <= 15",
    ),
}
KINDS = tuple(FORMATS)

# What could be an identifier: seven or more digits in groups, or a name with a digit, "@", "_" or "(at)" in it.
# A run of groups ends before one that goes on as a name, such as "5kg". It never fails there, so it is read once.
_GROUP = r"[0-9]++(?:[.-]{1,2}+[0-9]++)*+(?![A-Za-z@_])"
_GROUPED_DIGITS = (
    r"[+(]{0,2}+(?=[0-9](?:[ ()./-]{0,2}[0-9]){6})"
    + _GROUP
    + r"(?:[ ()./-]{1,2}+"
    + _GROUP
    + ")*+"
)
_NAME = (
    r"(?=[A-Za-z.%+-]*+(?:[0-9@_]|[(\[]at[)\]]))"
    r"@?[A-Za-z0-9]++(?:(?:[._%+@-]++|[(\[](?:at|dot)[)\]])[A-Za-z0-9]++)*+"
)
_CANDIDATE = rf"(?<![\p{{L}}0-9._%+@-])(?:{_GROUPED_DIGITS}|{_NAME})"
_PREFILTER_REGEX = r"[0-9@_(\[]"
# A pattern's precision is taken at the lower end of its 95 % Wilson interval, so a few lucky hits prove nothing.
_Z_SCORE = 1.96


@dataclass(frozen=True)
class PiiFindings:
    spans: DataFrame
    """Per document: ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``, ``learned``, ``confidence``), ordered
    by kind (those of ``KINDS``, then others by name) and then by start. A learned span overlaps no other."""
    patterns: DataFrame
    """Each trusted ``pattern``, with ``_`` for the identifier, its ``kind`` and its ``precision``."""


def find_personal_data(
    docs: DataFrame,
    rounds: int = 3,
    min_precision: float = 0.55,
    known: DataFrame | None = None,
    min_chars: int = 6,
) -> PiiFindings:
    """Find identifiers by format, then run up to ``rounds`` rounds of learning patterns and values from each other.

    ``known`` has further seeds as ``value`` and ``kind``; rows with a null are ignored. They are found where they look
    like an identifier, with a digit, "@" or "_" in them, and no format claims the place. A value that is not known
    needs ``min_chars`` characters, which keeps years and amounts from being taken for identifiers.
    """
    if rounds < 1:
        raise ValueError("At least one round is needed.")
    corpus = select_texts(docs)
    mentions = (
        _extract_mentions(corpus, min_chars)
        if known is None
        else _with_known_kinds(_extract_mentions(corpus, 1), known)
    )
    mentions = stored(
        mentions.where(f"kind IS NOT NULL OR length(value) >= {min_chars}"), "mentions"
    )
    learned, patterns = _bootstrap(mentions, rounds, min_precision)
    by_format = mentions.where("kind IS NOT NULL").selectExpr(
        "*", "false AS learned", "1D AS confidence"
    )
    by_context = lookup(
        mentions.where("kind IS NULL").drop("kind"), learned, "value", "inner"
    )
    span = "struct(kind, start, end, learned, confidence) AS span"
    place_of_kind = f"array_position(array_append({string_array(KINDS)}, kind), kind)"
    ordered = f"sort_array(collect_list(struct({place_of_kind}, {span}))).span AS spans"
    found = (
        by_format.unionByName(by_context.selectExpr("*", "true AS learned"))
        .groupBy("doc_id")
        .agg(F.expr(ordered))
    )
    spans = corpus.join(found, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )
    return PiiFindings(spans, patterns)


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """``doc_id`` and ``text``, with a tag such as ``[email]`` for each span. Overlapping spans share the first tag."""
    earlier = "PARTITION BY doc_id ORDER BY start, end, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    gaps = "sort_array(collect_list(struct(since, start, kind)) FILTER (WHERE start >= since)) AS gaps"
    layouts = (
        findings.spans.selectExpr("doc_id", "inline(spans)")
        .selectExpr("*", f"coalesce(max(end) OVER ({earlier}), 0) AS since")
        .groupBy("doc_id")
        .agg(*exprs(gaps, "max(end) AS tail"))
    )
    # In UTF-32 a place is found without counting from the start. The decoder drops one leading byte order mark.
    kept = "decode(X'0000FEFF' || substring(wide, 4 * gap.since + 1, 4 * (gap.start - gap.since)), 'UTF-32')"
    tagged = f"array_join(transform(gaps, gap -> {kept} || '[' || gap.kind || ']'), '')"
    redacted = let(
        "wide",
        "encode(make_valid_utf8(text), 'UTF-32')",
        f"{tagged} || substring(text, tail + 1)",
    )
    laid_out = select_texts(docs).join(layouts, "doc_id", "left")
    return laid_out.selectExpr("doc_id", f"if(gaps IS NULL, text, {redacted}) AS text")


def _extract_mentions(corpus: DataFrame, min_chars: int) -> DataFrame:
    """Each match of a format with its ``kind``, and each candidate clear of them without, with their ``patterns``."""
    searches = [
        _extract_matches(literal(kind), *rule) for kind, rule in FORMATS.items()
    ]
    searches.append(
        _extract_matches("string(NULL)", _CANDIDATE, f"length(value) >= {min_chars}")
    )
    in_order = "PARTITION BY doc_id ORDER BY start"
    overlaps = (
        f"max(if(kind IS NULL, NULL, end)) OVER ({in_order}) > start "
        f"OR min(if(kind IS NULL, NULL, start)) OVER ({in_order} DESC) < end"
    )
    return (
        corpus.where(F.col("text").rlike(_PREFILTER_REGEX))
        .selectExpr("doc_id", f"inline(concat({', '.join(searches)}))")
        .repartition("doc_id")
        .selectExpr(
            "*",
            "int(sum(advance) OVER (PARTITION BY doc_id, kind ORDER BY number)) AS end",
        )
        .where("valid")
        .selectExpr("*", "end - length(value) AS start")
        .selectExpr("*", f"coalesce({overlaps}, false) AS overlaps")
        .where("kind IS NOT NULL OR NOT overlaps")
        .select("doc_id", "kind", "start", "end", "value", "patterns")
    )


def _with_known_kinds(mentions: DataFrame, known: DataFrame) -> DataFrame:
    kinds = known.groupBy("value").agg(F.max("kind").alias("known_kind"))
    return (
        lookup(mentions, kinds, "value")
        .withColumn("kind", F.coalesce("kind", "known_kind"))
        .drop("known_kind")
    )


def _extract_matches(kind: str, pattern: str, valid: str) -> str:
    """The matches of a pattern in ``text``. The gaps between them give their places and their contexts."""
    fields = (
        f"'kind', {kind}, 'number', n, 'value', value, 'valid', valid, 'advance', length(gaps[n]) + length(value), "
        f"'patterns', if(valid, {_context_patterns('gaps[n]', 'gaps[n + 1]')}, NULL)"
    )
    match = let("valid", valid, f"named_struct({fields})")
    gaps = f"if(size(found) = 0, NULL, split(text, {literal(pattern)}))"
    described = let("gaps", gaps, f"transform(found, (value, n) -> {match})")
    return let("found", f"regexp_extract_all(text, {literal(pattern)}, 0)", described)


def _context_patterns(before: str, after: str) -> str:
    """The lexical patterns of one mention: up to three whole words before it, two after it, and one on each side."""
    shapes = (
        "get(prior, 0) || ' _'",
        "get(prior, 1) || ' ' || get(prior, 0) || ' _'",
        "get(prior, 2) || ' ' || get(prior, 1) || ' ' || get(prior, 0) || ' _'",
        "get(prior, 0) || ' _ ' || get(later, 0)",
        "'_ ' || get(later, 0) || ' ' || get(later, 1)",
    )
    first_words = r"r'\A(?:\P{L}*+\p{L}++){0,3}+', 0"
    nearest = (
        f"reverse(regexp_extract(reverse({before}), {first_words}))",
        f"regexp_extract({after}, {first_words})",
    )
    prior, later = (
        rf"regexp_extract_all(lower({side}), r'\p{{L}}+', 0)" for side in nearest
    )
    return let(
        "prior",
        f"reverse({prior})",
        let("later", later, f"array_compact(array({', '.join(shapes)}))"),
    )


def _bootstrap(
    mentions: DataFrame, rounds: int, min_precision: float
) -> tuple[DataFrame, DataFrame]:
    """The learned values (``value``, ``kind``, ``confidence``) and the patterns that vouch for them.

    The graph has one edge per distinct pattern and value, so copies of a page add no evidence.
    """
    edges = stored(
        mentions.selectExpr("explode(patterns) AS pattern", "value").distinct(),
        "pattern_graph",
    )
    certain = mentions.where("kind IS NOT NULL").selectExpr(
        "value", "kind", "1D AS confidence"
    )
    seeds = stored(certain.distinct(), "seeds")
    reach = edges.groupBy("pattern").agg(F.expr("count(*) AS n"))
    wilson = f"(hits + {_Z_SCORE**2 / 2} - {_Z_SCORE} * sqrt(hits * (n - hits) / n + {_Z_SCORE**2 / 4})) / (n + {_Z_SCORE**2}) AS precision"
    learned, n_learned = seeds.limit(0), 0
    for _ in range(rounds):
        votes = lookup(edges, seeds.unionByName(learned), "value", "inner")
        hits = votes.groupBy("pattern", "kind").agg(F.expr("sum(confidence) AS hits"))
        scored = hits.join(reach, "pattern").selectExpr("pattern", "kind", wilson)
        patterns = JoinSide.of(scored.where(F.col("precision") >= min_precision))
        learned = stored(
            _score_values(edges, patterns).join(seeds, "value", "left_anti"),
            "learned_values",
        )
        before, n_learned = n_learned, learned.count()
        if n_learned == before:
            break
    return learned, patterns.table


def _score_values(edges: DataFrame, patterns: JoinSide) -> DataFrame:
    """The patterns of one mention overlap and are no independent witnesses, so a value has its best one's precision."""
    best = F.expr("max(struct(round(precision, 9) AS confidence, kind)) AS best")
    vouched = lookup(edges, patterns, "pattern", "inner").groupBy("value").agg(best)
    return vouched.select("value", "best.kind", "best.confidence")
