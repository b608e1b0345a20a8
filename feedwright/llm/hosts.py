"""Column expressions that extract a URL's host and path, and a host's registered domain and public suffix."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. For any other host, the suffix is the last label.
COMPOUND_SUFFIXES = tuple("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx
    com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    """.split())

_IP_ADDRESS_PATTERN = r"\A(\[.*\]|[0-9]{1,3}(\.[0-9]{1,3}){3})\z"


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    raw_host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots so that variants of a host share one reputation."""
    return F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*+\z", ""),
        F.lit("."),
    )


def public_suffix(
    host: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the host's longest matching compound suffix, or else its last label. Empty for IP addresses."""
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        _extract_domain_suffix(host, compound_suffixes, 0)
    )


def registered_domain(
    host: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the public suffix plus the preceding label (eTLD+1). IP addresses are returned unchanged."""
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), host).otherwise(
        _extract_domain_suffix(host, compound_suffixes, 1)
    )


def _extract_domain_suffix(
    host: Column, compound_suffixes: Collection[str], extra_labels: int
) -> Column:
    domain_suffix = F.substring_index(host, ".", -1 - extra_labels)
    for label_count in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        has_compound_suffix = F.substring_index(host, ".", -label_count).isin(
            list(compound_suffixes)
        )
        domain_suffix = F.when(
            has_compound_suffix,
            F.substring_index(host, ".", -label_count - extra_labels),
        ).otherwise(domain_suffix)
    return domain_suffix
