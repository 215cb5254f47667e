"""Exports built from the stored Gold customer table."""

import logging

from tillhouse.sources.extracts import Extract, write_extract
from tillhouse.sources.lakehouse import CUSTOMER_RFM, CUSTOMER_SEGMENTS, Lakehouse

log = logging.getLogger(__name__)


def export_customer_rfm(lake: Lakehouse, one_file: bool = False) -> Extract:
    """Export the full RFM table, either unsorted in parallel or as one file sorted by customer ID."""
    sort_columns = ["customer_id"] if one_file else []
    extract = write_extract(
        lake.read(CUSTOMER_RFM), lake.extract_path(CUSTOMER_RFM), sort_columns
    )
    log.info("Exported %d customers to %s", extract.row_count, extract.path)
    return extract


def publish_customer_segments(lake: Lakehouse) -> Extract:
    """Write the customer-to-segment mapping table and its extract."""
    segments = lake.read(CUSTOMER_RFM).select("customer_id", "rfm_score", "segment")
    stored = lake.write(CUSTOMER_SEGMENTS, segments).read()
    return write_extract(stored, lake.extract_path(CUSTOMER_SEGMENTS))
