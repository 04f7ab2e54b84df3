"""Payment table maintenance: appends, backfills, layout, exports and migration."""
