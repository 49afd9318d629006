"""Input column configuration for each log and feature family."""

from collections.abc import Mapping
from dataclasses import dataclass

from traitforge.sources.schemas import TABLE_SCHEMAS

# Placeholder values that many unrelated users report instead of a real ID or balance.
PLACEHOLDER_MAC = "ffffffffffffffff"
PLACEHOLDER_DEVICE_CODE = "0000000000000000"
PLACEHOLDER_BALANCE = 100

DEVICE_CODES = ("device_code1", "device_code2", "device_code3")
DEVICE_IDS = (*DEVICE_CODES, "mac1")
DEVICE_LINKS = ("device1", "device2", *DEVICE_IDS, "ip1", "ip1_sub")
ACCOUNT_IDS = ("acc_id1", "acc_id2", "acc_id3")
ACCOUNT_LINKS = ("merchant", *ACCOUNT_IDS)

Columns = tuple[str, ...]


@dataclass(frozen=True)
class LogColumns:
    """A log's columns, grouped by their role in feature engineering."""

    name: str
    prefix: str
    numeric: Columns
    placeholders: Mapping[str, str | int]
    categories: Columns
    high_cardinality: Columns
    top_k: Mapping[str, int]
    shared_top_k: Mapping[str, int]
    popularity_links: Columns
    overlap_links: Columns
    sharing_links: Columns
    propagation_links: Columns
    graph_links: Columns

    @property
    def table(self) -> str:
        return f"{self.name}_log"

    @property
    def attributes(self) -> Columns:
        """All columns except ``uid`` and ``split``."""
        return tuple(
            name
            for name in TABLE_SCHEMAS[self.table].names
            if name not in ("uid", "split")
        )

    @property
    def flags(self) -> Columns:
        return tuple(f"flag_{column}" for column in self.placeholders)

    @property
    def histogram_attributes(self) -> Columns:
        return ("hour", "day_part", *self.categories, *self.flags)

    @property
    def propagation_partners(self) -> dict[str, list[str]]:
        """Map each propagation link column to ``uid`` and all other attributes.

        ``geo_code`` is also included as a link, paired with the non-numeric columns only.
        """
        columns = ("uid", *self.attributes)
        partners = dict.fromkeys(self.propagation_links, columns)
        partners["geo_code"] = tuple(
            column for column in columns if column not in self.numeric
        )
        return {
            link: [name for name in names if name != link]
            for link, names in partners.items()
        }

    @property
    def graph_partners(self) -> dict[str, list[str]]:
        """Map each graph link column to the link columns it forms an informative pair with."""
        links = self.graph_links
        return {
            link: [other for other in links if _is_informative_pair(link, other)]
            for link in links
        }


def _is_informative_pair(link: str, partner: str) -> bool:
    """Return whether an ordered pair of distinct link columns should produce graph features.

    Account columns pair only with other account columns. Pairs of device codes and the
    IP-to-subnet pair are excluded, since a device has one code of each type and an IP address
    has one subnet.
    """
    return (
        link != partner
        and (link in ACCOUNT_LINKS) == (partner in ACCOUNT_LINKS)
        and not (link in DEVICE_CODES and partner in DEVICE_CODES)
        and (link, partner) != ("ip1", "ip1_sub")
    )


OPERATION_COLUMNS = LogColumns(
    name="operation",
    prefix="op",
    numeric=("day_no",),
    placeholders={
        "mac1": PLACEHOLDER_MAC,
        "mac2": PLACEHOLDER_MAC,
        "device_code3": PLACEHOLDER_DEVICE_CODE,
    },
    categories=("success", "os"),
    high_cardinality=("mode_code", "device1", "device2", "wifi", "ip1_sub"),
    top_k={"mode_code": 30, "device1": 20, "device2": 35, "brand": 25},
    shared_top_k={"app_version": 15, "wifi": 10, "ip1_sub": 20},
    popularity_links=(*DEVICE_LINKS, "app_version", "wifi"),
    overlap_links=(*DEVICE_LINKS, "app_version", "wifi"),
    sharing_links=("ip1", "mac1", "wifi", "device1", "ip1_sub"),
    propagation_links=("ip1", "mac1", "mac2"),
    graph_links=(*DEVICE_LINKS, "geo_code", "mac2", "wifi"),
)

TRANSACTION_COLUMNS = LogColumns(
    name="transaction",
    prefix="trans",
    numeric=("day_no", "trans_amt", "bal"),
    placeholders={"mac1": PLACEHOLDER_MAC, "bal": PLACEHOLDER_BALANCE},
    categories=("channel", "amt_src1", "trans_type1", "trans_type2", "market_type"),
    high_cardinality=("merchant", "device1", "device2", "amt_src2", "ip1_sub"),
    top_k={
        "trans_amt": 25,
        "merchant": 10,
        "device1": 20,
        "device2": 35,
        "brand": 25,
        "amt_src2": 25,
    },
    shared_top_k={"merchant": 25, "bal": 10, "ip1_sub": 15},
    popularity_links=(*ACCOUNT_IDS, *DEVICE_LINKS),
    overlap_links=(*DEVICE_LINKS, *ACCOUNT_LINKS),
    sharing_links=("ip1", "mac1", "device1", "ip1_sub"),
    propagation_links=("merchant", "ip1", "mac1"),
    graph_links=(*DEVICE_LINKS, "geo_code", *ACCOUNT_LINKS),
)

# Device and network columns whose popularity (distinct user count) is added to each operation.
OPERATION_VALUE_LINKS = (
    "app_version",
    "device1",
    "device2",
    *DEVICE_IDS,
    "ip1",
    "ip2",
    "wifi",
    "ip1_sub",
    "ip2_sub",
)
