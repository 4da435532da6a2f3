"""PII type definitions: candidate patterns and the per-type inputs to the labeling functions.

Patterns use Java regex syntax. They are possessive and anchored at the start of a character run,
so matching takes linear time and constant stack depth on long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from marklake.llm.columns import array_sum


class PiiKind(NamedTuple):
    """Detection rules for one type of PII.

    ``trigger`` is a cheap prefilter; in texts that match it, ``pattern`` extracts candidates of at
    least ``min_chars`` characters. ``usual_form``, ``gazetteer`` and ``cues`` are patterns that
    provide positive evidence, with ``cues`` matched against the preceding text. ``check`` validates
    check digits or ranges. Candidates of a base kind that pass validation are always reported.
    """

    name: str
    trigger: str
    pattern: str
    usual_form: str
    gazetteer: str
    cues: str
    check: Callable[[Column], Column]
    min_chars: int = 1
    is_base: bool = False


# Gazetteers and cue words, in English, German, French and Spanish.
_FIRST_NAMES = (
    "Alice|Ana|Andrea|Anna|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|"
    "John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Louis|Lucía|Lukas|Manuel|Maria|María|"
    "Marie|Mary|Michael|Michel|Monika|Nathalie|Patricia|Paul|Peter|Philippe|Pierre|Richard|Robert|"
    "Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
_TITLES = "Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
_INSTITUTIONS = (
    "Airport|College|Company|Foundation|Hospital|Institute|License|School|University"
)
_STREETS = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Way"
_DOMAINS = "com|de|edu|es|fr|gov|io|net|org|uk"
_DIALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|65"
_BANK_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk[-_]|xox[abps]-"
_MAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|write"
_PHONE_CUES = "appelez|call|fax|mobile|phone|t[eé]l|telefon|teléfono|t[eé]l[eé]phone"
_PASSWORD_CUES = "contraseña|mot de passe|passwd|password|passwort|pwd"

# Context words indicating that a number or code is a non-personal identifier.
IMPERSONAL_CUES = (
    "build|checksum|commit|digest|doi|hash|invoice|isbn|md5|order|release|serial|sha[0-9]*|sku|"
    "tracking|version"
)

_DIGIT, _NOTHING = "[0-9]", "(?!)"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _passes_luhn(span: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = array_sum(
        transform(split(reverse(_extract_digits(span)), ""), weight_digit)
    )
    return when(
        length(_extract_digits(span)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = replace(concat(substr(span, lit(5)), left(span, lit(4))), lit(" "))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_rejection_check(pattern: str) -> Callable[[Column], Column]:
    """Build a check that returns false if a candidate matches ``pattern`` and null otherwise."""
    return lambda span: when(span.rlike(pattern), False)


KINDS = (
    PiiKind(
        name="email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        usual_form=r"^[A-Za-z0-9].*\.[A-Za-z]{2,24}$",
        gazetteer=rf"(?i)\.(?:{_DOMAINS})$",
        cues=_MAIL_CUES,
        check=lambda span: lit(True),
        is_base=True,
    ),
    PiiKind(
        name="ip",
        trigger=_DIGIT,
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        usual_form=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        gazetteer=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="address|client|host|ip|server",
        check=lambda span: span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        is_base=True,
    ),
    PiiKind(
        name="card",
        trigger=_DIGIT,
        pattern="[0-9](?:[ -]?[0-9])++",
        usual_form="^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        gazetteer=f"^(?:{_CARD_ISSUERS})",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        check=_passes_luhn,
        min_chars=13,
        is_base=True,
    ),
    PiiKind(
        name="phone",
        trigger=_DIGIT,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        usual_form=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$",
        gazetteer=rf"^\+(?:{_DIALLING_CODES})",
        cues=_PHONE_CUES,
        check=lambda span: length(_extract_digits(span)).between(10, 15),
        min_chars=8,
        is_base=True,
    ),
    PiiKind(
        name="mailbox",
        trigger=r"[\[(]at[\])]",
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        usual_form=r"^[A-Za-z].*[\[(]dot[\])]",
        gazetteer=rf"(?i)\b(?:{_DOMAINS})$",
        cues=_MAIL_CUES,
        check=_make_rejection_check("[0-9]$"),
    ),
    PiiKind(
        name="telephone",
        trigger=_DIGIT,
        pattern=r"(?=[(0-9])(?<![\w+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![ .-]?[0-9])",
        usual_form=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"
        r"|^0[1-9](?: [0-9]{2}){4}$",
        gazetteer=_NOTHING,
        cues=_PHONE_CUES,
        check=lambda span: when(~length(_extract_digits(span)).between(9, 12), False),
        min_chars=10,
    ),
    PiiKind(
        name="ssn",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        usual_form="^[0-8]",
        gazetteer=_NOTHING,
        cues="social security|ssn",
        check=_make_rejection_check("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        name="iban",
        trigger=_DIGIT,
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        usual_form="^[A-Z0-9]{4}(?: [A-Z0-9]{1,4}){3,}$",
        gazetteer=f"^(?:{_BANK_COUNTRIES})",
        cues="account|compte|cuenta|iban|konto",
        check=_passes_mod_97,
    ),
    PiiKind(
        name="birthdate",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![\w./-].)"
        r"(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
        usual_form=_NOTHING,
        gazetteer=_NOTHING,
        cues="birth|birthday|born|dob|geboren|geburtsdatum|nacid[ao]|nacimiento|naissance|née?",
        check=_make_rejection_check("^(?!.*(?:19|20)[0-9]{2})"),
    ),
    PiiKind(
        name="address",
        trigger=_DIGIT,
        pattern=rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_WORD}){{2,4}}",
        usual_form=_NOTHING,
        gazetteer=rf" (?:{_STREETS})\b",
        cues="address|lives at|living at|ship to",
        check=_make_rejection_check(rf"^(?!.* (?:{_STREETS}|St)\b)"),
    ),
    PiiKind(
        name="secret",
        trigger=_DIGIT,
        pattern=r"(?<![\w-])[\w-]{20,}+",
        usual_form="^(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})$",
        gazetteer=f"^(?:{_KEY_PREFIXES})",
        cues="apikey|bearer|key|secret|token",
        check=_make_rejection_check("^[^0-9]*+$|^[^A-Za-z]*+$"),
    ),
    PiiKind(
        name="password",
        trigger=f"[=:](?<=(?iu:{_PASSWORD_CUES}) ?.)",
        pattern=rf"""[^\s"'](?<=(?iu:{_PASSWORD_CUES}) ?[=:] ?["']?.)[^\s"']{{3,}}+""",
        usual_form=r"^(?=.*\p{L})(?=.*[^\p{L}.,])",
        gazetteer=_NOTHING,
        cues=_PASSWORD_CUES,
        check=_make_rejection_check(
            r"(?i)^(?:[*x.]++$|[$<{\[]|(?:none|null|password|required|true|false)\b)"
        ),
    ),
    PiiKind(
        name="name",
        trigger=r"\p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLES})\.? {_WORD}(?: {_WORD})?"
        rf"|{_WORD} (?!(?:{_TITLES})\b|(?:{_FIRST_NAMES}) \p{{Lu}}){_WORD})",
        usual_form=rf"^(?:{_TITLES})\.? ",
        gazetteer=rf"^(?:(?:{_TITLES})\.? )?(?:{_FIRST_NAMES}) ",
        cues="dear|heiße|m'appelle|me llamo|name|nom|nombre|patient|regards|signed|sincerely",
        check=_make_rejection_check(f" (?:{_INSTITUTIONS}|{_STREETS})$"),
    ),
)
