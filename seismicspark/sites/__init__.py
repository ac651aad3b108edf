"""Seismic hazard assessment for candidate building sites.

Events and sites are both deduplicated by location before they are compared, so a geothermal
field or a group of co-located sites costs no more to process than a single point.
"""
