SELECT DISTINCT itemid FROM raw_props
