"""DataFrame operators over many series at once (keyed by ``series_id``)."""
