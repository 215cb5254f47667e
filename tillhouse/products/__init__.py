"""Product and inventory analytics. Revenue is gross: returns are excluded, not subtracted."""
