"""Customer analytics: recency, frequency and monetary (RFM) value, segmentation and lifecycle."""
