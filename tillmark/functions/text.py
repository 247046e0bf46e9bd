"""Normalisation of manually entered labels."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, when

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# A capitalised word or a run of uncased letters. Digraphs and ordinal indicators must go through title_case.
_WORD_PATTERN = r"(?:[\p{Lu}&&[^ǄǇǊǱ]]\p{Ll}*+|[\p{Lo}&&[^ªº]]++)"
_NORMALISED_LABEL_PATTERN = rf"\A[!-@]*+{_WORD_PATTERN}(?:[ -@]++{_WORD_PATTERN})*+\z"


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``KID'S e-bike`` becomes ``Kid'S E-Bike``.

    ``initcap`` only treats spaces as word boundaries, so a space is inserted before each run and removed afterwards.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER_PATTERN}++", " $0")
    # U+0149 is the only character whose capitalised form starts with an uncased character, U+02BC.
    return regexp_replace(initcap(spaced), f" (?=\u02bc?{_CASED_LETTER_PATTERN})", "")


def normalise_label(text: Column) -> Column:
    """Trim whitespace and apply title case. Most labels are already normalised and need only one regex match."""
    return when(text.rlike(_NORMALISED_LABEL_PATTERN), text).otherwise(
        title_case(btrim(text, lit(WHITE_SPACE)))
    )
