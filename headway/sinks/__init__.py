"""Writers: landed snapshot documents, stored layers, the partitioned
stop-event table and CSV exports of the score tables."""
