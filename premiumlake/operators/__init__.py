"""DataFrame operators: history cleansing and reload, fact assembly, dimensions,
integrity checks, distributed NTILE, RFM scoring and the latest-month profile."""
