"""Personal data in texts: proposed by patterns, confirmed by checks, scored by context.

Each kind of data has a pattern that proposes spans, a check that confirms
them (a checksum where the kind has one), a score, and words that raise the
score when they stand shortly before the span.  Spans that reach
``LEAST_SCORE`` are reported.

Everything is a Spark SQL expression.  A text is cut at the matches of a
pattern, and one pass over the pieces adds up their lengths, which gives the
place of every match in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.4
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40

_DIGITS = "regexp_replace(x.hit, '[^0-9]', '')"

# Luhn: every second digit from the right is doubled, and the sum of all digits is divisible by 10.
_LUHN = f"""aggregate(
    split(reverse({_DIGITS}), ''), named_struct('sum', 0, 'twice', false),
    (s, d) -> named_struct(
        'sum', s.sum + if(s.twice, int(d) * 2 - if(int(d) > 4, 9, 0), int(d)), 'twice', not s.twice),
    s -> s.sum % 10 = 0)"""

# Mod 97: the first four characters go to the end, letters count from A = 10, and the number leaves 1.
_MOD_97 = """aggregate(
    split(regexp_replace(substr(replace(x.hit, ' ', ''), 5) || substr(x.hit, 1, 4), ' ', ''), ''), 0,
    (r, c) -> if(c between '0' and '9', r * 10 + ascii(c) - 48, r * 100 + ascii(c) - 55) % 97,
    r -> r = 1)"""


# Length of the account numbers (IBAN) of each country, from their public registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30,
}


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, in one piece or in groups of four.

    A word in capitals behind the number is then not taken for a part of it.
    """
    forms = []
    for length in sorted(set(IBAN_LENGTHS.values())):
        countries = "|".join(c for c, n in IBAN_LENGTHS.items() if n == length)
        fours, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{last}")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``check`` is SQL over ``x.hit``, the matched text.  ``sign`` is a pattern
    that is quick to search and found in every match; texts without it are
    not searched further.
    """

    name: str
    pattern: str
    sign: str
    check: str = "true"
    score: float = 0.6
    context: str = ""


# A match begins where a run of its characters begins, or where the match before it ended:
# beginning later in a run that has failed would only fail again, at a cost that grows with the square of its length.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"

KINDS = (
    Kind("email", _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", context="mail|contact"),
    Kind(
        "ip",
        _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        check="x.hit rlike r'^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\\.|$)){4}$'",
        context="address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9][\x20-]?[0-9]",
        check=f"if(length({_DIGITS}) between 14 and 19, {_LUHN}, false)",
        context="card|visa|credit",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        check=f"length({_DIGITS}) between 10 and 15",
        context="phone|call|mobile",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        r"[A-Z]{2}[0-9]{2}",
        check=_MOD_97,
        context="iban|account",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"[0-9]-[0-9]",
        score=0.3,
        context="ssn|social security",
    ),
    Kind(
        "secret",
        # Keys that well-known services begin in a fixed way, and hexadecimal ones.
        r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,200}|"
        r"AIza[A-Za-z0-9_-]{35}|sk_(?:live|test)_[A-Za-z0-9]{16,200}|[0-9a-f]{16,64})(?![A-Za-z0-9])",
        r"AKIA|gh[opsur]_|xox[abprs]-|AIza|sk_(?:live|test)_|[0-9a-f]{16}",
        score=0.3,
        # The first characters of a key stand at the end of its context.
        context="token|password|passwd|secret|key|akia|(?:gh[opsur]_|xox[abprs]|aiza|sk_[lt])$",
    ),
)

#: Kinds that every result counts, in the order in which spans at one place are listed.
COUNTED = ("email", "ip", "card", "phone")

_SPANS = "array<struct<start: int, kind: int, end: int, score: double>>"


def _at_pieces(text: str, kind: Kind, result: str) -> str:
    """SQL array of ``result`` for each match ``x.hit`` and the text ``x.gap`` between it and the match before.

    The last element stands for the text behind all matches; its ``hit`` is
    null.  ``result`` can also refer to ``pieces``, all elements, and to
    ``i``, the number of those before ``x``.
    """
    pattern = f"r'{kind.pattern}'"
    pieces = f"""zip_with(split({text}, {pattern}), regexp_extract_all({text}, {pattern}, 0),
        (gap, hit) -> named_struct('gap', gap, 'hit', hit))"""
    return f"transform(array({pieces}), pieces -> transform(pieces, (x, i) -> {result}))[0]"


# The end of the text before a match, earlier matches included. A piece with a match has one character at least.
_BEFORE = f"""right(array_join(transform(
    slice(pieces, greatest(i - {CONTEXT_CHARS - 1}, 1), least(i, {CONTEXT_CHARS})),
    p -> right(p.gap || p.hit, {CONTEXT_CHARS})), '') || right(x.gap, {CONTEXT_CHARS}), {CONTEXT_CHARS})"""


def _score(kind: Kind) -> str:
    """SQL for the score of ``x.hit``; 0 if there is none or the check fails."""
    score = f"{kind.score}"
    if kind.context:
        near = f"lower({_BEFORE} || left(x.hit, 4)) rlike '{kind.context}'"
        score = f"if({near}, {kind.score + CONTEXT_BONUS}, {kind.score})"
    return f"if(x.hit is null, 0d, if({kind.check}, double({score}), 0d))"


def _kind_spans(text: str, number: int, kind: Kind) -> str:
    """SQL array of the spans of one kind, in their order."""
    piece = f"named_struct('gap', length(x.gap), 'hit', coalesce(length(x.hit), 0), 'score', {_score(kind)})"
    return f"""if({text} rlike r'{kind.sign}', aggregate({_at_pieces(text, kind, piece)}, named_struct('at', 0, 'found', cast(array() as {_SPANS})),
        (s, x) -> named_struct(
            'at', s.at + x.gap + x.hit,
            'found', if(x.score < {LEAST_SCORE}, s.found, s.found || array(named_struct(
                'start', s.at + x.gap, 'kind', {number}, 'end', s.at + x.gap + x.hit, 'score', x.score)))),
        s -> s.found), array())"""


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``spans``: start, kind number, end and score of each piece of personal data.

    Places are code points from 0, the end exclusive.  Spans are in the order
    of their starts, then of ``kinds``; spans of one kind do not overlap.
    Null and empty texts have no spans.  A column named ``spans`` is replaced.
    """
    text = f"coalesce(`{text_col}`, '')"
    found = ", ".join(_kind_spans(text, number, kind) for number, kind in enumerate(kinds))
    return docs.withColumn("spans", F.expr(f"array_sort(concat({found}))"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, as in ``<EMAIL>``.

    Kinds are masked one after the other in the order of ``kinds``, so of two
    that overlap the first is named.  Null texts stay null.
    """
    for kind in kinds:
        masked = f"x.gap || if({_score(kind)} >= {LEAST_SCORE}, '<{kind.name.upper()}>', coalesce(x.hit, ''))"
        joined = f"array_join({_at_pieces('t', kind, masked)}, '')"
        # The column is named once for each kind; plans that put these expressions into each other stay small.
        docs = docs.withColumn(
            text_col, F.expr(f"transform(array(`{text_col}`), t -> if(t rlike r'{kind.sign}', {joined}, t))[0]")
        )
    return docs


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data for each row.

    ``id_col``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (SHA-256 of the spans of these four kinds) and ``spans``
    (all spans), each span written as ``kind:start:end`` and joined by commas.
    Repeated rows are reported alike, and an empty table gives no rows.
    """
    names = "array({})".format(", ".join(f"'{k.name}'" for k in KINDS))
    written = f"array_join(transform({{}}, s -> {names}[s.kind] || ':' || s.start || ':' || s.end), ',')"
    base = f"filter(spans, s -> s.kind < {len(COUNTED)})"
    counts = [f"bigint(size(filter(spans, s -> s.kind = {i}))) as n_{name}" for i, name in enumerate(COUNTED)]
    found = find_personal_data(docs.select(id_col, F.col(text_col).alias("text")))
    return found.selectExpr(
        f"`{id_col}`", *counts, f"sha2({written.format(base)}, 256) as base_sha256", f"{written.format('spans')} as spans"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the folder's ``documents`` table."""
    return span_report(spark.read.parquet(f"{folder}/documents.parquet"))
