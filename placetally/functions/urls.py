"""Allowlist validation for source URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from placetally.functions import ColumnOrName, as_column
from placetally.functions.text import contains_any

ACCEPTED = "accepted"


def https_authority(url: ColumnOrName) -> Column:
    """Extract the HTTPS authority, up to the first ``/``, ``?`` or ``#``; null if not HTTPS."""
    url = as_column(url)
    return when(
        url.startswith("https://"), regexp_extract(url, r"\Ahttps://([^/?#]*)", 1)
    )


def https_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from an HTTPS URL, without user info or port."""
    host_and_port = substring_index(https_authority(url), "@", -1)
    return lower(regexp_replace(host_and_port, r":[0-9]+\z", ""))


@dataclass(frozen=True)
class AllowList:
    """Allowlist that requires source URLs to use HTTPS and match one of ``domains``.

    The default is a case-sensitive substring match on the authority, so lookalike hosts pass and
    uppercase hosts fail. With ``strict``, the host must be a listed domain or a subdomain of one.
    """

    domains: Sequence[str] = ("gazetteer.example",)
    strict: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.domains, str) or not all(self.domains):
            raise ValueError("domains must be a list of non-empty domain names")

    def accepts(self, url: ColumnOrName) -> Column:
        if self.strict:
            dotted_host = concat(lit("."), https_host(url))
            matches = (
                dotted_host.endswith(f".{domain.lower()}") for domain in self.domains
            )
            is_allowed = reduce(or_, matches, lit(False))
        else:
            is_allowed = contains_any(https_authority(url), self.domains)
        return coalesce(is_allowed, lit(False))

    def verdict(self, url: ColumnOrName) -> Column:
        """Return the validation status: ``accepted``, ``not_https`` or ``domain_not_allowed``."""
        return (
            when(self.accepts(url), ACCEPTED)
            .when(https_authority(url).isNull(), "not_https")
            .otherwise("domain_not_allowed")
        )
