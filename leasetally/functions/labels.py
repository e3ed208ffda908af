"""Client keys, line types, type codes and invoice IDs. Text is never implicitly trimmed or case-folded."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    date_format,
    get,
    length,
    lit,
    regexp_instr,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from leasetally.functions.periods import ID_LABEL_FORMAT

# The title keyword that identifies equipment exports, and the regions billed as domestic.
EQUIPMENT_KEYWORD = "Equipment"
DOMESTIC_REGIONS = ("North America", "United States")

ACTIVE_STATUS = "Active"
CODE_SEPARATOR = "_"
NUM_INLINE_PREFIXES = 3


def parse_report_kind(title: Column) -> Column:
    """Classify an export as 'equipment' or 'lease' from its title. Returns null for a null title."""
    is_equipment = array_contains(split(title, " "), EQUIPMENT_KEYWORD)
    return when(is_equipment, "equipment").when(title.isNotNull(), "lease")


def extract_key_from_title(title: Column | str) -> Column:
    """The client key in a title such as 'Lease Report for KEY.portal.example'."""
    return substring_index(substring_index(title, " ", -1), ".", 1)


def extract_key_from_path(path: Column | str) -> Column:
    """Extract the client key from a path such as 'inbox/KEY.v2.xlsx'."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def build_prefix_set(prefixes: Column | str) -> Column:
    """Precompute the struct that `starts_with_any` matches against from an array of prefixes.

    Iterating over the array for every lease would halve scan throughput, because higher-order functions do not
    support codegen. Instead, the first few prefixes are compared directly and the rest are combined into one regex.
    """
    remaining_prefixes = F.slice(prefixes, NUM_INLINE_PREFIXES + 1, size(prefixes))
    escaped = transform(
        remaining_prefixes, lambda prefix: regexp_replace(prefix, r"\p{Punct}", r"\\$0")
    )
    pattern = array_join(
        transform(escaped, lambda prefix: concat(lit(r"\A"), prefix)), "|"
    )
    return struct(
        *(
            get(prefixes, index).alias(f"prefix_{index}")
            for index in range(NUM_INLINE_PREFIXES)
        ),
        when(pattern != "", pattern).alias("pattern"),
    )


def starts_with_any(text: Column, prefix_set: Column) -> Column:
    """Check whether `text` starts with any prefix in a `build_prefix_set` struct. Nulls never match."""
    is_match = regexp_instr(text, prefix_set["pattern"]) > 0
    for index in range(NUM_INLINE_PREFIXES):
        is_match |= text.startswith(prefix_set[f"prefix_{index}"])
    return coalesce(is_match, lit(False))


def classify_territory(
    region: Column, domestic_regions: Sequence[str] = DOMESTIC_REGIONS
) -> Column:
    """Classify a region as 'Domestic' or 'International'. Returns null for a null region."""
    return when(region.isin(*domestic_regions), "Domestic").when(
        region.isNotNull(), "International"
    )


def lease_line_type(
    status: Column, region: Column, domestic_regions: Sequence[str]
) -> Column:
    """Build a lease's line type from its status, appending the territory if the lease is billed by region."""
    return concat_ws(" - ", status, classify_territory(region, domestic_regions))


def type_code(customer: Column, service: Column) -> Column:
    """Build the price matrix lookup key for a customer and service."""
    return concat(customer, lit(CODE_SEPARATOR), service)


def lease_type_code(
    customer: Column, status: Column, region: Column, domestic_regions: Sequence[str]
) -> Column:
    """Build a lease's type code. Domestic regions share a price; other regions are priced individually."""
    international_region = when(~region.isin(*domestic_regions), region)
    return type_code(
        customer,
        concat_ws(
            " - ",
            lease_line_type(status, region, domestic_regions),
            international_region,
        ),
    )


def extract_service(code: Column, customer: Column) -> Column:
    """Extract the service from a type code by stripping the customer prefix."""
    return substr(code, length(customer) + len(CODE_SEPARATOR) + 1)


def build_external_id(period_end: Column | str, customer: Column | str) -> Column:
    """Build the ID the accounting system uses to group lines into an invoice. IDs can collide across customers."""
    customer_prefix = translate(substring(customer, 1, 5), " ", "_")
    return concat(date_format(period_end, ID_LABEL_FORMAT), customer_prefix)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, which preserves string length and is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)
