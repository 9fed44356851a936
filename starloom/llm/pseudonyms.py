"""Pseudonymise PII with keyed, format-preserving encryption.

Each value is matched by regex, validated, and permuted within the valid values of its format. Equal
values therefore get equal pseudonyms in every document and distinct values never collide, without
a lookup table or a shuffle. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from starloom.llm.batches import apply_text_kernel
from starloom.llm.feistel import FeistelCipher
from starloom.llm.frames import restore_columns, stash_columns

_MONTHS = """
    January February March April May June July August September October November December
""".split()
_MONTH = "|".join([*_MONTHS, *(name[:3] for name in _MONTHS)])
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_SOCIAL_SECURITY_FIELDS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_SECRET_LABEL_PATTERN = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
)
_CHARACTERS_PER_CHUNK = 256


def _permute_card(cipher: FeistelCipher, found: str) -> str | None:
    network, *account, check_digit = _extract_digits(found)
    if network not in "23456" or _luhn_digit([network, *account]) != check_digit:
        return None
    payload = [network, *cipher.fields(account, [digits] * len(account), "card")]
    return _replace_digits(found, [*payload, _luhn_digit(payload)])


def _luhn_digit(payload: list[str]) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _permute_iban(cipher: FeistelCipher, found: str) -> str | None:
    if found != _with_iban_check(found):
        return None
    account = _extract_digits(found[4:])
    account = cipher.fields(account, [digits] * len(account), f"iban {found[:2]}")
    return _with_iban_check(found[:4] + _replace_digits(found[4:], account))


def _with_iban_check(iban: str) -> str:
    rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return f"{iban[:2]}{98 - remainder:02}{iban[4:]}"


def _permute_ssn(cipher: FeistelCipher, found: str) -> str | None:
    fields = [int(field) for field in found.split("-")]
    if not all(
        field in domain for field, domain in zip(fields, _SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.fields(fields, _SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _permute_phone(cipher: FeistelCipher, found: str) -> str | None:
    number = _extract_digits(found)
    if found.startswith("+") and number[0] != "1":
        if number[0] == "0" or not 8 <= len(number) <= 15:
            return None
        domains = [digits] * (len(number) - 2)
    elif number[:-10] in ([], ["1"]) and len(number) >= 10:
        # North American area codes and exchanges start with 2-9. An invalid one may be a typo
        # in a real number, so it is still replaced, with another invalid one.
        area, exchange = (
            digits[2:] if number[i] >= "2" else digits[:2] for i in (-10, -7)
        )
        domains = [area, digits, digits, exchange, *[digits] * 6]
    else:
        return None
    country = number[: -len(domains)]
    national = number[-len(domains) :]
    return _replace_digits(
        found, [*country, *cipher.fields(national, domains, "phone")]
    )


def _permute_ip_address(cipher: FeistelCipher, found: str) -> str | None:
    octets = [int(octet) for octet in found.split(".")]
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in found.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.fields(octets, domains, "ip")))


def _permute_date(cipher: FeistelCipher, found: str) -> str | None:
    parts = re.findall(r"\w+", found)
    if parts[0].isalpha() or "/" in found and int(parts[0]) <= 12:
        field_order = ("month", "day", "year")
    else:
        field_order = (
            ("year", "month", "day") if len(parts[0]) == 4 else ("day", "month", "year")
        )
    fields = dict(zip(field_order, parts))
    month_matches = [
        i for i, name in enumerate(_MONTHS, 1) if name.startswith(fields["month"])
    ]
    month = month_matches[0] if month_matches else int(fields["month"])
    try:
        date_value = date(int(fields["year"]), month, int(fields["day"]))
    except ValueError:
        return None
    if date_value.toordinal() not in _DAYS:
        return None
    while True:
        date_value = date.fromordinal(
            *cipher.fields([date_value.toordinal()], [_DAYS], "date")
        )
        # Cycle-walk dd/mm/yyyy dates until the day exceeds 12, or they would parse as mm/dd/yyyy.
        if date_value.day > 12 or field_order[0] != "day" or "/" not in found:
            break
    is_padded = (
        fields["day"].startswith("0") if month_matches else min(map(len, parts)) == 2
    )
    formatted = {
        field: str(getattr(date_value, field)).zfill(1 + is_padded)
        for field in field_order
    }
    if month_matches:
        formatted["month"] = _MONTHS[date_value.month - 1][
            : None if fields["month"] in _MONTHS else 3
        ]
    replacements = iter(formatted.values())
    return re.sub(r"\w+", lambda _: next(replacements), found)


def _permute_email(cipher: FeistelCipher, found: str) -> str:
    prefix, tld = found.rsplit(".", 1)
    return f"{_permute_characters(cipher, prefix, 'email')}.{tld}"


def _permute_secret(cipher: FeistelCipher, found: str) -> str:
    label = re.match(f"{_SECRET_LABEL_PATTERN}|AKIA", found)[0]
    return label + _permute_characters(cipher, found[len(label) :], "secret")


def _permute_characters(cipher: FeistelCipher, found: str, tweak: str) -> str:
    """Permute letters and digits, preserving each character's class and case."""
    permuted = []
    for start in range(0, len(found), _CHARACTERS_PER_CHUNK):
        chunk = found[start : start + _CHARACTERS_PER_CHUNK].lower()
        domains = [
            digits if c.isdigit() else ascii_lowercase if c.isalpha() else c
            for c in chunk
        ]
        permuted += cipher.fields(chunk, domains, f"{tweak} {start}")
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(found, permuted)
    )


def _extract_digits(text: str) -> list[str]:
    return re.findall(r"\d", text)


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return re.sub(r"\d", lambda _: next(replacements), template)


# Maps each PII type to its pattern and the function that validates and permutes it. The first match
# wins. Patterns treat digits alike, so a pseudonym is detected the same way as its original value.
_PII_TYPES: dict[str, tuple[str, Callable[[FeistelCipher, str], str | None]]] = {
    "secret": (
        rf"{_SECRET_LABEL_PATTERN}(?=[\w/+.-]*\d)[\w/+.-]{{7,}}\w|AKIA[A-Z\d]{{16}}",
        _permute_secret,
    ),
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3}|[A-Z\d]{1,3})?",
        _permute_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": (
        r"(?:\+\d[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,8}){2,5}",
        _permute_phone,
    ),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
        rf"|(?:{_MONTH}) \d\d?,? \d{{4}}|\d\d? (?:{_MONTH}) \d{{4}}",
        _permute_date,
    ),
}

# A match must not be part of a longer word or number, but a "T" and a time of day may follow it.
_PII_PATTERNS = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_TYPES.items()
)
_PII_REGEX = re.compile(
    rf"(?<![A-Za-z\d])(?<!\d[.-])(?:{_PII_PATTERNS})(?:(?![A-Za-z\d]|[.-]\d)|(?=T\d\d:))".encode()
)

# Every PII match contains one of these, so lines without any can be skipped.
_PREFILTER_REGEX = re.compile(rb"[0-9@]|AKIA")

_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add their spans as a `pseudonyms` column.

    - Card numbers and IBANs must have a valid checksum, and their pseudonyms have one too. A card's
      first digit and an IBAN's letters are preserved.
    - Social security numbers must be assignable. Phone numbers must have a valid length, keep the
      start of their country code, and map to the same digits regardless of punctuation.
    - IPv4 addresses keep the width of each octet.
    - Dates must be valid and fall between 1900 and 2099. A date maps consistently across formats,
      except for dd/mm/yyyy, whose pseudonyms always have a day greater than 12.
    - Email addresses, access keys and assigned passwords keep their pattern of letters and digits.

    `pseudonyms` lists each `kind` with its byte offsets in the output text (end exclusive). Invalid
    values and null or empty texts are left unchanged. A pseudonym may be someone's real value.
    Each row is processed independently and in full, so null ids and duplicate rows are safe.
    """
    return _permute_documents(docs, FeistelCipher(key))


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymise`. Restored dates may differ in zero padding or month abbreviation."""
    return _permute_documents(docs, FeistelCipher(key, inverse=True))


def _permute_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    result_schema = (
        "text binary, spans array<struct<kind: string, start: long, end: long>>"
    )
    result_col = apply_text_kernel(
        lambda: partial(_permute_texts, cipher), result_schema
    )
    df = stash_columns(docs, "text").withColumn("changed", result_col)
    text = coalesce(col("changed.text").cast("string"), "text")
    return restore_columns(df, docs, text=text, pseudonyms=col("changed.spans"))


def _permute_texts(cipher: FeistelCipher, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_permute_text(cipher, text) for text in texts.to_pylist()], _RESULT_ARROW_TYPE
    )


def _permute_text(
    cipher: FeistelCipher, text: bytes
) -> tuple[bytes | None, list[tuple]]:
    """Return the rewritten text (None if nothing was replaced) and the spans of its pseudonyms."""
    result = bytearray()
    spans = []
    cursor = 0
    line_end = 0
    while candidate := _PREFILTER_REGEX.search(text, line_end):
        line_start = text.rfind(b"\n", 0, candidate.start()) + 1
        line_end = text.find(b"\n", candidate.start()) + 1 or len(text)
        for match in _PII_REGEX.finditer(text, line_start, line_end):
            if pseudonym := _PII_TYPES[match.lastgroup][1](cipher, match[0].decode()):
                result += text[cursor : match.start()] + pseudonym.encode()
                spans.append(
                    (match.lastgroup, len(result) - len(pseudonym), len(result))
                )
                cursor = match.end()
    return bytes(result + text[cursor:]) if spans else None, spans
