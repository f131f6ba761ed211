"""Region, language and category codes used by the service."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, substring_index, try_element_at, when

# Regions in which groups are ranked, mapped to their flag emojis.
REGION_FLAG_EMOJIS = {
    "de": "🇩🇪",
    "en": "🌎",
    "es": "🇪🇸",
    "it": "🇮🇹",
    "other": "",
    "pt": "🇧🇷/🇵🇹",
    "ru": "🇷🇺",
}
REGIONS = tuple(REGION_FLAG_EMOJIS)

# Languages supported for bot messages.
TEXT_LANGS = ("en", "it", "pt")
DEFAULT_LANG = "en"

# Categories that a group can choose, keyed by their stored code.
CATEGORIES = {
    "a": "news",
    "b": "science_and_education",
    "c": "religion",
    "d": "entertainment",
    "e": "family_and_home",
    "f": "sport",
    "g": "art_and_culture",
    "h": "politics",
    "i": "information_technology",
    "j": "game_and_apps",
    "k": "love",
    "l": "tourism",
    "m": "economics",
}


def decode(code: Column, mapping: dict) -> Column:
    """Look up a code in `mapping`, returning null for unknown codes."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), code
    )


def category_by_number(number: Column) -> Column:
    """Return the category code for a 1-based menu position. The menu is sorted by category name."""
    return decode(
        number.cast("int"),
        dict(enumerate(sorted(CATEGORIES, key=CATEGORIES.get), start=1)),
    )


def primary_subtag(tag: Column | str) -> Column:
    """Return the primary subtag of a language tag, e.g. 'pt' for 'pt-br'."""
    return substring_index(tag, "-", 1)


def guessed_lang(tag: Column | str) -> Column:
    """Infer a new user's language from their app's language tag, falling back to `DEFAULT_LANG`."""
    lang = primary_subtag(tag)
    return when(lang.isin(*TEXT_LANGS), lang).otherwise(DEFAULT_LANG)
