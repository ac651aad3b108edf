"""Jobs that move data from the feed to the marts. Each can be interrupted at any point and safely rerun."""
