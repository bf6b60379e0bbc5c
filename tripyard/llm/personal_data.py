"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns find most of it; what passes their checks is always reported.
Looser candidates (obfuscated addresses, national phone numbers, card numbers
with a wrong check digit) are decided by weak supervision: labelers for form,
known names and context each vote, expectation-maximisation over all
candidates estimates how reliable each labeler is, and the votes weighted so
train a classifier of spans that decides the looser candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import brought_back, regex_spans, running, set_aside, stored

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
#: The look-behinds keep long runs of characters from being tried again at each of them. They stand
#: after the first character, so that most places are ruled out by that character alone.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(] ?(?:at|AT) ?[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(] ?(?:dot|DOT) ?[\])] ?)[A-Za-z0-9-]++)++",
    "phone": r"[(0-9](?<![0-9+.-].)(?:(?<=\()[0-9]{2,5}\) ?|(?<=[0-9])[0-9]{1,4}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[.-][0-9])",
}
#: Top-level domains, first digits of cards, and area codes in brackets that speak for a candidate.
_KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(10|172|192|[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": "^[3-6]", "phone": r"^(\+|\(?0|\([0-9]{3}\))",
}
#: Words before a candidate that speak for it, in English, German, French and Spanish.
_CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|kontakt|courriel|correo)\b", "ip": r"(?i)\b(ip|host|server|serveur|servidor|address|adresse)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|telefon|call|mobile|fax|anruf|handy|téléphone|appelez|teléfono|móvil)\b",
}
#: Words that speak against it: versions, orders and other numbering.
_OTHER = r"(?i)\b(version|v|release|isbn|order|invoice|serial|bestellung|rechnung|commande|facture|pedido|factura)[ .:#]*$"
_SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,strict:boolean,votes:string,form:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    """The check that a match of the strict pattern must pass to be reported in any case."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    n = F.length(_digits(match))
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(match))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _candidate(kind: str, span: Column, strict: bool) -> Column:
    match, before = span["match"], span["before"]
    passes = _passes(kind, match) if strict else F.lit(False)
    vote = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
    votes = F.concat(vote(passes, ~passes & F.lit(strict)), vote(match.rlike(_KNOWN[kind]), ~match.rlike(_KNOWN[kind])),
                     vote(before.rlike(_CUES[kind]), before.rlike(_OTHER)))
    form = F.concat_ws(" ", F.lit(kind), F.concat(F.lit("length "), F.least(F.length(match) / 6, F.lit(6)).cast("int")),
                       F.concat(F.lit("follows "), F.when(before.rlike(r"[\p{L}\p{N}]$"), "word").when(before.rlike(r"[:=(]$|[:=] $"), "label").otherwise("gap")),
                       F.concat(F.lit("parted "), F.when(match.rlike("[ ()]"), "wide").when(match.rlike("[-.]"), "tight").otherwise("not")))
    return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end"),
                    passes.alias("strict"), F.concat(F.lit(kind[0]), votes).alias("votes"), form.alias("form"))


def with_candidates(docs: DataFrame, text: str = "text", out: str = "candidates") -> DataFrame:
    """Add all strict matches and the looser candidates that no reported span overlaps."""
    df = docs
    for kind in KINDS:
        df = regex_spans(df, text, STRICT[kind], f"_{kind}", {"email": "@", "phone": r"\+"}.get(kind, ""))
    for kind in LOOSE:
        df = regex_spans(df, text, LOOSE[kind], f"_loose_{kind}", r"[\[(] ?(?:at|AT) ?[\])]" if kind == "email" else "")
    found = lambda kind, column, strict: F.transform(column, lambda span: _candidate(kind, span, strict))
    strict = F.concat(*[found(kind, f"_{kind}", True) for kind in KINDS])
    loose = F.concat(*[found(kind, f"_loose_{kind}", False) for kind in LOOSE])
    df = df.withColumn("_strict", strict.cast(_SPAN))
    # What fails its check is worth a second look only as a card with a mistyped digit.
    second = F.filter(F.concat("_strict", loose.cast(_SPAN)), lambda c: ~c["strict"] & (
        (c["kind"] != "card") & ~c["votes"].rlike("^.-") | c["form"].rlike("^card length [23]")))
    df = df.withColumn("_sure", F.filter("_strict", lambda c: c["strict"])).withColumn("_second", second)
    apart = F.filter("_second", lambda c: ~F.exists("_sure", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    df = df.withColumn(out, F.when(F.size("_second") > 0, F.concat("_sure", apart)).otherwise(F.col("_sure")))
    return df.drop("_strict", "_sure", "_second", *[f"_{k}" for k in KINDS], *[f"_loose_{k}" for k in LOOSE])


def _speaks(vote: str, evidence: float) -> float:
    """What a vote adds to the log-odds: a labeler may prove useless, but its yes is never a no, nor the reverse."""
    return max(0.0, evidence) if vote == "+" else min(0.0, evidence) if vote == "-" else evidence


def _reliable(counts: Iterable[tuple[str, int]], rounds: int = 50) -> dict[str, float]:
    """Probability that a candidate with given votes is personal data, by expectation-maximisation."""
    counts = defaultdict(int, {votes: sum(n for v, n in counts if v == votes) for votes in {v for v, _ in counts}})
    belief = {v: min(0.95, max(0.05, 0.5 + 0.25 * (v[1:].count("+") - v[1:].count("-")))) for v in counts}
    for _ in range(rounds):
        totals, seen = [1.0, 1.0], defaultdict(lambda: 0.5)
        for votes, n in counts.items():
            for truth, share in enumerate((1 - belief[votes], belief[votes])):
                totals[truth] += n * share
                for labeler, vote in enumerate(votes[1:]):
                    seen[truth, labeler, vote] += n * share
        for votes in counts:
            odds = math.log(totals[1] / totals[0]) + sum(
                _speaks(v, math.log(seen[1, i, v] / (totals[1] + 0.5) * (totals[0] + 0.5) / seen[0, i, v])) for i, v in enumerate(votes[1:]))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_spans(candidates: DataFrame, column: str = "candidates") -> list[str]:
    """Votes and forms of the looser candidates to report.

    Only counts per combination of votes and form reach the driver: a few
    hundred rows, whatever the size of the corpus.
    """
    rows = (candidates.select(F.explode(column).alias("c")).groupBy("c.votes", "c.form", "c.strict").agg(F.count("*").alias("n"))).collect()
    belief = _reliable([(r["votes"], r["n"]) for r in rows])
    # Naive Bayes on the span's form, its kind and each vote, trained on the believed labels.
    features = lambda r: [("form", r["form"].split(" ", 1)[1]), *enumerate(r["votes"])]
    totals, seen = [1.0, 1.0], defaultdict(lambda: 0.5)
    for r in rows:
        for truth, share in enumerate((1 - belief[r["votes"]], belief[r["votes"]])):
            totals[truth] += r["n"] * share
            for feature in features(r):
                seen[truth, feature] += r["n"] * share
    odds = lambda r: math.log(totals[1] / totals[0]) + sum(
        _speaks(f[1], math.log(seen[1, f] / totals[1] * totals[0] / seen[0, f])) for f in features(r))
    return sorted(f"{r['votes']} {r['form']}" for r in rows if not r["strict"] and odds(r) > 0)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text, replacing a column named ``out``.

    An array of (start, rank, kind, end, strict), ordered by start and then by
    the order of KINDS; code points, end exclusive. ``strict`` marks spans that
    passed a strict pattern's check. Null texts have none; all rows are kept.
    """
    # Stored, so that texts are searched once for both fitting and reporting.
    candidates = stored(with_candidates(set_aside(docs), f"_row.`{text}`", "_candidates"), "personal-data")
    accepted = fit_spans(candidates.select("_candidates"), "_candidates")
    kept = F.filter("_candidates", lambda c: c["strict"] | F.concat_ws(" ", c["votes"], c["form"]).isin(accepted))
    spans = F.transform(kept, lambda c: F.struct(*[c[f].alias(f) for f in ("start", "rank", "kind", "end", "strict")]))
    return brought_back(candidates, docs.columns, out, F.sort_array(spans))


def redacted(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in square brackets; overlapping spans hide all they cover."""
    ends = F.concat(F.array(F.lit(0).cast("long")), running(F.transform(spans, lambda s: s["end"]), F.greatest))
    pieces = F.transform(spans, lambda s, i: F.concat(
        F.substring(F.col(text), (F.get(ends, i) + 1).cast("int"), F.greatest(s["start"] - F.get(ends, i), F.lit(0)).cast("int")),
        F.lit("["), F.upper(s["kind"]), F.lit("]")))
    rest = F.substring(F.col(text), (F.try_element_at(ends, F.lit(-1)) + 1).cast("int"), F.lit(2**31 - 1))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col(text))
