-- Each vendor as it is today.
SELECT * FROM vendor_versions WHERE is_current
