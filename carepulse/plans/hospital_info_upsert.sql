SELECT * FROM current_listing
