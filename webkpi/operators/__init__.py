"""Table operators: decoding, session facts, sequencing, quantiles, dedup and graph steps."""
