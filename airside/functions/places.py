"""State and region expressions derived from ``City, ST`` names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, right, translate

from airside.functions.constants import typed_literal

# The nine divisions of the US Census Bureau and their states.
CENSUS_DIVISIONS = {
    "pacific": ("WA", "OR", "CA", "AK", "HI"),
    "mountain": ("MT", "ID", "WY", "NV", "UT", "CO", "AZ", "NM"),
    "westNorthCentral": ("ND", "SD", "NE", "KS", "MN", "IA", "MO"),
    "westSouthCentral": ("OK", "TX", "AR", "LA"),
    "eastNorthCentral": ("WI", "IL", "MI", "IN", "OH"),
    "eastSouthCentral": ("KY", "TN", "MS", "AL"),
    "middleAtlantic": ("NY", "PA", "NJ"),
    "newEngland": ("ME", "VT", "NH", "MA", "CT", "RI"),
    "southAtlantic": ("WV", "MD", "DE", "DC", "VA", "NC", "SC", "GA", "FL"),
}
NO_DIVISION = "N/A"


def state_code(city_name: Column) -> Column:
    """Extract the state code as the last two characters of a city name, without normalisation."""
    return right(city_name, lit(2))


def census_division(state: Column) -> Column:
    """Look up a state's census division, returning ``NO_DIVISION`` for territories, invalid codes and nulls."""
    state_to_division = {
        code: division
        for division, states in CENSUS_DIVISIONS.items()
        for code in states
    }
    return coalesce(
        typed_literal(state_to_division, "map<string, string>")[state], lit(NO_DIVISION)
    )


def fold_case(text: Column) -> Column:
    """Lowercase the characters that map to ``a``-``z``, without loading the Unicode tables that ``lower`` needs."""
    return translate(text, ascii_uppercase + "\N{KELVIN SIGN}İ", ascii_lowercase + "ki")


def city_slug(city_name: Column) -> Column:
    """Slugify a city name to match the weather sheet's columns: ``St. Paul, MN`` becomes ``st_paul_mn``."""
    return regexp_replace(fold_case(city_name), "[^a-z0-9]+", "_")


def is_domestic() -> Column:
    """Return whether a passenger segment starts and ends in the United States."""
    return (col("origin_country") == "US") & (col("dest_country") == "US")
