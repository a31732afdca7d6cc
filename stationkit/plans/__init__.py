"""Named end-to-end jobs over an archive folder, and the SQL that checks them."""
