"""Writers for view folders, catalog tables and topics."""
