"""End-to-end jobs, from advert text to valuation, that persist their stages and can be rerun."""
