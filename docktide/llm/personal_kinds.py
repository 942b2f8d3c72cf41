"""Candidate patterns and labeler rules for each kind of personal data (PII).

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds prevent backtracking and deep
recursion on very long runs, without changing what the patterns match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Andreas Andrew Anna Anthony Antonio Barbara Carlos Carmen Catherine Charles
    Christopher Daniel David Elizabeth Emily Emma Francisco François George Hans Isabel Jacques
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura
    Linda Lisa Manuel Margaret Maria María Marie Mary Matthew Michael Michel Monika Nancy Nathalie
    Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang"""
SURNAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hernandez Jackson Johnson Jones Lefebvre López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Rodriguez Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson Wagner
    Weber Williams Wilson"""
# Words indicating that a capitalised phrase names a place, organisation or thing.
IMPERSONAL_WORDS = """
    Airport Avenue Bank Bridge City College Company Corporation Foundation Hospital Inc Institute
    Island Lake Library License Ltd Museum Park Prize Public River Road Saint San School Square
    Station Street University"""
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
# Capitalised words that often come before a name without being part of it.
LEAD_WORDS = "And Ask But By Call Contact Dear Email From Hello Hi Patient Thanks The To When With"
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Terrace Way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo"
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster"
)
MONTHS = "January February March April May June July August September October November December"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
# Words that precede non-personal identifiers, such as order or serial numbers.
REFERENCE_WORDS = (
    "build invoice isbn item model order part ref release section serial sku version"
)


@dataclass(frozen=True)
class LabelerPatterns:
    """A labeler's regexes. It votes -1 if `opposes` matches, else 1 if `supports` does, else 0."""

    supports: str | None = None
    opposes: str | None = None


@dataclass(frozen=True)
class PersonalDataKind:
    """A kind of personal data. `pattern` finds candidates in texts matching the `sign` prefilter.

    A `base` kind is rule-based: a candidate is accepted if it passes format and checksum checks.
    """

    name: str
    pattern: str
    sign: str | None = "[0-9]"
    base: bool = False
    format: LabelerPatterns = LabelerPatterns()
    checksum: Callable[[Column], Column] | None = None
    gazetteer: LabelerPatterns = LabelerPatterns()
    before: LabelerPatterns = LabelerPatterns()
    after: LabelerPatterns = LabelerPatterns()


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in `value` pass the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(digits, weight_digit), F.lit(0), lambda acc, x: (acc + x) % 10
        )
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Return whether an IBAN has valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _build_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _full_match_labeler(pattern: str) -> LabelerPatterns:
    return LabelerPatterns(supports="^", opposes=f"^(?!(?:{pattern})$)")


def _context_labeler(
    supporting: str, opposing: str = REFERENCE_WORDS
) -> LabelerPatterns:
    """Build a labeler for preceding keywords. Up to two words may follow a supporting keyword."""
    return LabelerPatterns(
        supports=rf"(?iu){_build_word_pattern(supporting)}(?:[ :]+\p{{L}}+){{0,2}}[ .:#=(]*$",
        opposes=rf"(?iu){_build_word_pattern(opposing)}(?: id| no| number)?[ .:#=]*$",
    )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+(?:[-'’]?\p{Lu}\p{Ll}{1,24}+)?(?![\p{L}\p{N}])"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

_MAILBOXES = LabelerPatterns(
    _build_word_pattern(MAIL_PROVIDERS), f"^{_build_word_pattern(ROLE_MAILBOXES)}"
)
_MAIL_CUES = _context_labeler("contact correo courriel e-mail email mail write")
_PHONE_CUES = _context_labeler(
    "call cell fax mobile phone reach tel telefon teléfono téléphone telephone"
)
_CARD_CUES = _context_labeler(
    "amex card carte credit debit karte mastercard tarjeta visa"
)
# The leading digits of American Express, Visa, Mastercard and Discover cards.
_CARD_ISSUERS = LabelerPatterns("^(?:3[47]|4|5[1-5]|2[2-7]|6011|65)")

KINDS = (
    PersonalDataKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        base=True,
        format=LabelerPatterns("^"),
        gazetteer=_MAILBOXES,
        before=_MAIL_CUES,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        base=True,
        format=_full_match_labeler(rf"(?>{_OCTET}\.){{3}}{_OCTET}"),
        gazetteer=LabelerPatterns(opposes=r"^(?:0|127|255)\."),
        before=_context_labeler("address client from host ip login server"),
    ),
    PersonalDataKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        base=True,
        format=_full_match_labeler("(?:[ -]?[0-9]){16,19}"),
        checksum=passes_luhn,
        gazetteer=_CARD_ISSUERS,
        before=_CARD_CUES,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        format=_full_match_labeler("(?:[^0-9]*+[0-9]){8,15}"),
        gazetteer=LabelerPatterns(
            r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)", r"^\+0"
        ),
        before=_PHONE_CUES,
    ),
    # Shorter card numbers, and card numbers adjacent to another number.
    PersonalDataKind(
        "payment_card",
        r"(?<![0-9][.-]?)(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
        checksum=passes_luhn,
        gazetteer=LabelerPatterns(opposes=f"^(?!{_CARD_ISSUERS.supports})"),
        before=_CARD_CUES,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?<![0-9][.-]?|\p{L})(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{3,4}|[0-9]{3}-[0-9]{4})"
        r"(?![.-]?[0-9]|\p{L})",
        format=LabelerPatterns(
            r"^(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-]|^0[1-9][ .]"
        ),
        before=_PHONE_CUES,
        after=LabelerPatterns(r"(?i)^,? ?\(?(?:ext|home|mobile|office|work)\b"),
    ),
    PersonalDataKind(
        "ssn",
        "(?<![0-9]-?)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        format=_full_match_labeler("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        before=_context_labeler("security ssn taxpayer"),
    ),
    PersonalDataKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksum=passes_mod_97,
        gazetteer=LabelerPatterns(
            opposes=f"^(?!{_build_word_pattern(IBAN_COUNTRIES)})"
        ),
        before=_context_labeler("account compte cuenta iban konto transfer"),
    ),
    PersonalDataKind(
        "birth_date",
        r"(?<![0-9][./-]?)(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}"
        r"|[12][0-9]{3}-[0-9]{2}-[0-9]{2}"
        rf"|(?:[0-9]{{1,2}} )?(?=\p{{Lu}}){_build_word_pattern(MONTHS)}"
        r"(?: [0-9]{1,2},)? [12][0-9]{3})(?![0-9])",
        before=_context_labeler(
            "birth birthday born dob geboren nacida nacido né née", "published updated"
        ),
    ),
    PersonalDataKind(
        "address",
        rf"(?<![\p{{L}}\p{{N}}.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
        gazetteer=LabelerPatterns(f"{_build_word_pattern(STREET_TYPES)}$"),
        before=_context_labeler("address deliver lives living resides ship"),
        after=LabelerPatterns(r"^\.?,? (?:Apt|Suite|Unit)\b|\b[A-Z]{2} [0-9]{5}\b"),
    ),
    PersonalDataKind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        rf"(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        sign=r"[\[(]at",
        format=LabelerPatterns("[A-Za-z]{2}$"),
        gazetteer=_MAILBOXES,
        before=_MAIL_CUES,
    ),
    PersonalDataKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_build_word_pattern(f'{TITLES} {LEAD_WORDS}')})"
        rf"(?:{_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}"
        rf"|(?<=(?:Dr|Mr|Mrs|Ms)\.? ){_CAPITALISED_WORD})",
        sign=None,
        format=LabelerPatterns(opposes=r"^(\S+) \1(?!\S)"),
        gazetteer=LabelerPatterns(
            f"^{_build_word_pattern(GIVEN_NAMES)}|{_build_word_pattern(SURNAMES)}$",
            _build_word_pattern(IMPERSONAL_WORDS),
        ),
        before=LabelerPatterns(
            rf"(?:{_build_word_pattern(TITLES)}\.?|(?i:dear|name is|name:|patient|regards,|signed by))\s$",
            r"(?i)\b(?:in|near|the) $",
        ),
        after=LabelerPatterns(
            r"^,? (?:aged|asked|replied|said|says|told|was born|wrote)\b"
        ),
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
