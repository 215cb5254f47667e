SELECT count(*) - count(COLUMNS(*)) FROM ${ingest/typed_text}
