"""Models that infer missing catalogue data: product groups, vehicle linkages and line layouts."""
