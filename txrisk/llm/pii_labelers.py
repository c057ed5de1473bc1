"""Candidate PII patterns and the weak-supervision labeling functions that vote on each span.

A labeling function is a column expression over a candidate's ``kind``, its ``value`` and its
``left_context`` (the preceding text). It returns 1 for PII, -1 for non-PII and 0 to abstain.

The patterns are Java regular expressions. They use possessive quantifiers and match only from the
start of a run, so they take linear time and do not overflow the stack on texts of any length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule-based kinds: a match is PII if and only if it passes `is_valid`.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Learned kinds: a match is only a candidate span, which the classifier accepts or rejects.
LEARNED_PATTERNS = {
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?+\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll}|\p{L})",
    "address": r"(?<![\w.])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "local_phone": r"(?<![\w+-])(?<!\d )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "birth_date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w-])",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?+[A-Z0-9]{4}){2,7}+(?: ?+[A-Z0-9]{1,3}+)?(?!\w)",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    "spelled_email": (
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    ),
}
PATTERNS = BASE_PATTERNS | LEARNED_PATTERNS

# A text can only match if it contains one of these substrings, so most texts skip most patterns.
DIGITS = tuple("0123456789")
PREFILTER_SUBSTRINGS = {kind: DIGITS for kind in PATTERNS} | {
    "email": ("@",),
    "phone": ("+",),
    "name": (" ",),
    "spelled_email": ("at]", "at)"),
}

# Stricter formats that real values follow.
STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}",
    "ip": r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}",
    "phone": r"\+[1-9][0-9]{0,2}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "local_phone": r"\(?[2-9][0-9]{2}\)?[ .-]?[2-9].*",
    "iban": r"(?:[A-Z0-9] ?){15,34}",
    "spelled_email": r".*[\]). ][A-Za-z]{2,24}",
}

# Gazetteers.
GIVEN_NAMES = tuple(
    """ahmed alice amanda ana andrea andreas andrew anna anne antonio barbara bob brian camille
    carlos carmen carol charles chen chris claire daniel david elena elizabeth emily emma eric
    fatima francisco george hans helen isabel ivan jack jacques james jane javier jean jennifer
    jessica john jorge jose josé joseph juan julia karen kevin klaus laura linda lisa lucia luis
    lukas manuel margaret maria maría marie mark martin mary matthew michael michel miguel mohammed
    monika nancy nicolas olivia pablo patricia paul pedro peter philippe pierre priya raj richard
    robert sabine sandra sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang
    yuki""".split()
)
STREET_WORDS = tuple(
    """ave avenue blvd boulevard calle court drive lane place rd road rue square st strasse street
    way""".split()
)
TOP_LEVEL_DOMAINS = "ca com de edu es eu fr gov info io it net nl org uk".split()
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split()
KEY_PREFIXES = "aiza akia ghp_ glpat- sk- sk_live_ xoxb-".split()
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 65".split()
NON_PERSON_WORDS = tuple(
    """avenue bank city college company county hotel inc island lake library license ltd museum
    north park public river road school south state states street the university""".split()
)

# Keywords that, shortly before a span, suggest a given PII kind or suggest that it is not PII.
CONTEXT_KEYWORDS = {
    "email": "contact e-mail email mail write",
    "ip": "address client host ip server",
    "card": "amex card credit mastercard payment visa",
    "phone": "call fax mobile phone tel telephone",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed",
    "address": "address deliver lives living resides ship",
    "national_id": "id security ssn taxpayer",
    "local_phone": "call fax mobile phone tel telephone",
    "birth_date": "birth birthday born dob geboren",
    "iban": "account bank iban transfer",
    "secret": "apikey bearer key passwd password secret token",
    "spelled_email": "contact e-mail email mail write",
}
NON_PII_CONTEXT_KEYWORDS = "build checksum commit invoice isbn order part published release serial sku version".split()


def is_valid(kind: Column, value: Column) -> Column:
    """Return whether a match of a base kind passes its validation check; null for other kinds."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    is_valid_card = F.when(
        F.length(digits).between(13, 19), _luhn_sum(digits) % 10 == 0
    ).otherwise(False)
    checks = {
        "email": F.lit(True),
        "ip": is_valid_ip,
        "card": is_valid_card,
        "phone": F.length(digits).between(9, 15),
    }
    return _case_by_kind(kind, checks)


def apply_labelers(
    kind: Column, value: Column, left_context: Column
) -> dict[str, Column]:
    """Return the vote column of each labeling function, keyed by name."""
    is_strict_match = _case_by_kind(
        kind,
        {
            name: value.rlike(rf"\A(?:{pattern})\z")
            for name, pattern in STRICT_PATTERNS.items()
        },
    )
    gazetteer_patterns = {
        "email": rf"\.{_alternation_pattern(TOP_LEVEL_DOMAINS)}\z",
        "card": rf"\A{_alternation_pattern(CARD_PREFIXES)}.{{11}}",
        "name": rf"\A{_alternation_pattern(GIVEN_NAMES)} ",
        "address": rf" {_alternation_pattern(STREET_WORDS)}( |\z)",
        "iban": rf"\A{_alternation_pattern(IBAN_COUNTRIES)}",
        "secret": rf"\A{_alternation_pattern(KEY_PREFIXES)}",
        "spelled_email": rf"\b{_alternation_pattern(TOP_LEVEL_DOMAINS)}\z",
    }
    in_gazetteer = _case_by_kind(
        kind,
        {name: value.rlike(pattern) for name, pattern in gazetteer_patterns.items()},
    )
    has_keyword = _case_by_kind(
        kind,
        {
            name: _is_preceded_by_keyword(left_context, keywords.split())
            for name, keywords in CONTEXT_KEYWORDS.items()
        },
    )
    return {
        "strict_shape": _vote(is_strict_match, ~is_strict_match),
        "validity": _vote(is_valid(kind, value), ~is_valid(kind, value)),
        "placeholder": _vote(against=value.rlike(r"(\w)\1{7}|\A(\w)(?:\W?\2){5}")),
        "gazetteer": _vote(in_gazetteer),
        "impersonal_word": _vote(
            against=(kind == "name")
            & value.rlike(rf"\b{_alternation_pattern(NON_PERSON_WORDS)}\b")
        ),
        "cue": _vote(has_keyword),
        "impersonal_cue": _vote(
            against=_is_preceded_by_keyword(left_context, NON_PII_CONTEXT_KEYWORDS)
        ),
        "unsupported": _vote(
            against=is_strict_match.isNull()
            & ~has_keyword
            & ~in_gazetteer.eqNullSafe(True)
        ),
    }


def shape_features(value: Column, left_context: Column) -> dict[str, Column]:
    """Return span features that no labeling function uses, to help the classifier generalise."""
    return {
        "short": F.length(value) < 8,
        "long": F.length(value) > 24,
        "grouped": value.rlike("[0-9][ .-][0-9]"),
        "assigned": left_context.rlike(r"""[:=] ?["']?\z"""),
        "starts_sentence": left_context.rlike(r"(?:\A|\n|[.!?] )\z"),
    }


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    branches = [
        F.when(condition, vote)
        for condition, vote in ((in_favour, 1), (against, -1))
        if condition is not None
    ]
    return F.coalesce(*branches, F.lit(0))


def _case_by_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(*(F.when(kind == name, case) for name, case in cases.items()))


def _alternation_pattern(words: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(words)})"


def _is_preceded_by_keyword(left_context: Column, keywords: Sequence[str]) -> Column:
    """Return whether either of the last two words before a span is in ``keywords``."""
    return left_context.rlike(
        rf"(?<!\p{{L}}){_alternation_pattern(keywords)}(?:\P{{L}}++\p{{L}}++)?\P{{L}}*+\z"
    )


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    return F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
