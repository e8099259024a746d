r"""Find personal data in text: patterns propose spans, checksums and context decide.

Each kind has a pattern that proposes spans and a test that a span must pass: address
ranges, the Luhn checksum of card numbers, the mod-97 checksum of bank accounts.
Words shortly before a span then raise its score.  Kinds in ``BASE`` are
reported whatever their score; the others only from ``MIN_SCORE`` on.

The patterns never back up over what they have read (possessive quantifiers), and a
match cannot start inside a run whose beginning has failed, so the work stays in
proportion to the text, however long its runs of letters or digits are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.7
CONTEXT_CHARS = 40
BASE = ("email", "ip", "card", "phone")
_NAME = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
#: Characters of an account number after its country and two check digits, and the countries that use them.
_ACCOUNTS = {
    11: "NO",
    12: "BE",
    14: "DK|FI|FK|FO|GL|NL|SD",
    15: "MK|SI",
    16: "AT|BA|EE|KZ|LT|LU|MN|XK",
    17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    19: "AE|GI|IL|IQ|OM|SO|TL",
    20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    21: "LY|PT|ST",
    22: "IS|TR",
    23: "BI|DJ|FR|GR|IT|MC|MR|SM",
    24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE",
    27: "MT|SC",
    28: "LC",
    29: "RU",
}
_KNOWN_ACCOUNT = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size}}}" for size, countries in _ACCOUNTS.items())
#: Elsewhere it is written in one piece, or in groups of four of which the last may be shorter.
_OTHER_ACCOUNT = rf"(?!{'|'.join(_ACCOUNTS.values())})[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}+|(?=(?:\x20?[A-Z0-9]){{11}})(?:\x20[A-Z0-9]{{4}}\b){{2,7}}+(?:\x20[A-Z0-9]{{1,3}}\b)?)"
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN_ACCOUNT}|{_OTHER_ACCOUNT})\b",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Score of a span that passed its test, and the words before it that add 0.3.
SCORES = {
    "email": (0.9, "mail|contact|write"),
    "ip": (0.7, "ip|server|host|address"),
    "card": (0.9, "card|visa|credit|payment"),
    "phone": (0.8, "phone|call|tel|mobile|fax"),
    "iban": (0.9, "iban|account|bank|transfer"),
    "national_id": (0.4, "ssn|social|security|identity"),
}
_SPANS = "array<struct<start:bigint,order:int,kind:string,end:bigint,score:double>>"
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of 12 to 19 digits has a right last digit; null for longer or shorter ones."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    total = F.aggregate(places, F.lit(0), lambda total, place: total + value(place))
    return F.when(F.length(digits).between(12, 19), total % 10 == 0)


def iban_valid(found: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, with letters read as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, 5, 31), F.substring(plain, 1, 4))

    def remainder(total: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, (total * 10 + code - 48) % 97).otherwise((total * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), remainder) == 1


def _passes(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.coalesce(luhn_valid(_digits(F.when(F.length(found) <= 37, found))), F.lit(False))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return iban_valid(found)
    return F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it inside loops."""
    return F.transform(F.array(value), use)[0]


def _found(kind: str) -> Column:
    """The spans of one kind.

    Splitting at the pattern gives the text between the matches; adding up the lengths
    of both gives each match's place.  Lengths are added up in blocks of 256 first, so
    a text with very many matches takes no quadratic time.
    """
    pattern, (score, context) = PATTERNS[kind], SCORES[kind]
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)
    steps = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("found"), g.alias("gap")))

    def length(step: Column) -> Column:
        return F.length(step["found"]) + F.length(step["gap"])

    def add_up(values: Column, size: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda total, value: total + size(value))

    def placed(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / 256).cast("int")), lambda b: F.slice(steps, b * 256 + 1, F.lit(256)))
        return _once(blocks, lambda blocks: _once(F.transform(blocks, lambda block: add_up(block, length)), lambda sums: places(blocks, sums)))

    def places(blocks: Column, sums: Column) -> Column:
        def place(block: Column, number: Column) -> Column:
            return _once(
                add_up(F.slice(sums, F.lit(1), number), lambda n: n),
                lambda before: F.transform(
                    block,
                    lambda step, i: F.struct(
                        (before + add_up(F.slice(block, F.lit(1), i), length) + F.length(step["gap"])).alias("start"),
                        step["found"].alias("found"),
                        step["gap"].alias("gap"),
                        (number * 256 + i).alias("number"),
                    ),
                ),
            )

        return F.flatten(F.transform(blocks, place))

    def span(item: Column, steps: Column) -> Column:
        # A match has two characters or more, so this many earlier ones fill the context.
        most = CONTEXT_CHARS // 2
        earlier = F.slice(steps, F.greatest(item["number"] - most + 1, F.lit(1)), F.least(item["number"], F.lit(most)))
        before = F.aggregate(earlier, F.lit(""), lambda text, step: F.right(F.concat(text, step["gap"], step["found"]), F.lit(CONTEXT_CHARS)))
        near = F.lower(F.right(F.concat(before, item["gap"]), F.lit(CONTEXT_CHARS))).rlike(context)
        return F.struct(
            item["start"].cast("long").alias("start"),
            F.lit((*BASE, *PATTERNS).index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            (item["start"] + F.length(item["found"])).cast("long").alias("end"),
            F.when(near, min(1.0, score + 0.3)).otherwise(score).alias("score"),
        )

    def spans(steps: Column) -> Column:
        passed = F.filter(placed(steps), lambda item: _passes(kind, item["found"]))
        found = F.transform(passed, lambda item: span(item, steps))
        return found if kind in BASE else F.filter(found, lambda s: s["score"] >= MIN_SCORE)

    return F.when(F.size(matches) > 0, _once(steps, spans)).otherwise(F.array().cast(_SPANS))


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of start, order, kind, end and score, by start and then by the
    order of kinds; places count code points from 0 and the end is exclusive.  Spans of
    different kinds may overlap.  Null and empty texts have none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", F.array_sort(F.concat(*(_found(kind) for kind in PATTERNS))).alias("spans"))
