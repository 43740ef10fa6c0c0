SELECT revenue FROM ${agg_global}
