"""Jobs for One Day International (ODI) cricket match and ball-by-ball data."""
