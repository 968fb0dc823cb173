"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is built from Spark's own functions and stays within a row, so nothing is
shuffled. The patterns never back up over what they have read, which keeps very long runs
of letters or digits linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"
#: Characters of a bank account number (IBAN), without spaces, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "(?:" + "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}"
                         for size, countries in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
#: What each kind of span looks like. ``\G`` lets a match start right after the last one.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Only the first four characters are read, so that a false start hides no number within it.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?={_IBAN})[A-Z0-9]{{4}}",
}
#: A character that each match of a kind holds; texts without it are not searched.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
#: Words that speak for a kind when they stand shortly before or after it.
CONTEXT = {
    "email": "mail|contact|write|kontakt|correo",
    "ip": "ip|address|host|server|adresse",
    "card": "card|visa|mastercard|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|telefon|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
#: Certainty of a confirmed span without, and with, such a word nearby.
PLAIN, NEARBY = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}, 0.1
REACH = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Country and check digits move to the end, letters count 10 to 35; the remainder is 1."""
    plain = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.regexp_extract_all(moved, F.lit("(.)"), 1), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return _mod97(value) if kind == "iban" else F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind as array<struct<kind, start, end, score>>."""
    pattern = PATTERNS[kind]

    def place(values: Column, gaps: Column) -> Column:
        # A match starts after all earlier matches and the gaps between them.
        length = lambda part, n: F.aggregate(F.slice(part, 1, n), F.lit(0), lambda t, x: t + F.length(x))
        begin = lambda i: length(values, i) + length(gaps, i + 1)

        def whole(v: Column, i: Column) -> Column:
            # With a space before each character, an account number has twice its length at most.
            return F.regexp_extract(F.substring(text, begin(i) + 1, F.lit(2 * max(IBAN_LENGTHS))), _IBAN, 0) if kind == "iban" else v

        good = F.filter(F.transform(values, lambda v, i: F.struct(i.alias("i"), whole(v, i).alias("v"))),
                        lambda x: _confirmed(kind, x["v"]))

        def span(x: Column) -> Column:
            start = begin(x["i"])
            behind = gaps[x["i"] + 1]
            if kind == "iban":
                behind = F.substring(behind, F.length(x["v"]) - 3, F.length(behind))
            around = F.concat_ws(" ", F.right(gaps[x["i"]], F.lit(REACH)), F.left(behind, F.lit(REACH)))
            near = F.lower(around).rlike(rf"\b(?:{CONTEXT[kind]})")
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(x["v"])).alias("end"),
                            (F.lit(PLAIN[kind]) + F.when(near, NEARBY).otherwise(0.0)).alias("score"))
        return F.transform(good, span)

    # One-element arrays bind the matches and the gaps, so that each is computed once.
    both = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
                            F.split(text, pattern, -1).alias("gaps")))
    found = F.flatten(F.transform(both, lambda b: place(b["values"], b["gaps"])))
    some = text.contains(MARKS[kind]) if kind in MARKS else F.length(text) > 0
    return F.when(some, found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_private_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: confirmed spans of every whole text, array<struct<kind, start, end, score>>.

    Kinds come in the order of ``PATTERNS``, spans of a kind by place; positions count code
    points from 0, the end excluded. IP parts are at most 255, cards have 13 to 19 digits
    that pass the Luhn check, phone numbers 9 to 15 digits, and account numbers pass the
    mod-97 check. A null or empty text has no spans; an existing ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(spans_col, F.concat(*[_spans(kind, text) for kind in PATTERNS]))
