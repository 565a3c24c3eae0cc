"""Reading and writing tables: declared-schema readers, snapshots, bulk export."""
