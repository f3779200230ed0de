"""Readers: landed feed tables and snapshots, timetables, stored layers, CSV
exports, timetable archives and binary feed payloads."""
