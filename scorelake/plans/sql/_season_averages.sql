avg(fga) AS fga,
sum(fg) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fg IS NOT NULL), 0) AS fg_pct,
avg(fg3) AS fg3,
avg(fg3a) AS fg3a,
sum(fg3) FILTER (fg3a IS NOT NULL) / nullif(sum(fg3a) FILTER (fg3 IS NOT NULL), 0) AS fg3_pct,
avg(ft) AS ft,
avg(fta) AS fta,
sum(ft) FILTER (fta IS NOT NULL) / nullif(sum(fta) FILTER (ft IS NOT NULL), 0) AS ft_pct,
avg(orb) AS orb,
avg(drb) AS drb,
avg(trb) AS trb,
avg(ast) AS ast,
avg(stl) AS stl,
avg(blk) AS blk,
avg(tov) AS tov,
avg(pf) AS pf,
sum(fg + 0.5 * fg3) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fg IS NOT NULL AND fg3 IS NOT NULL), 0) AS efg_pct,
sum(fg3a) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fg3a IS NOT NULL), 0) AS fg3a_rate,
sum(fta) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fta IS NOT NULL), 0) AS fta_rate,
avg(orb_pct) FILTER (isfinite(orb_pct)) AS orb_pct,
avg(tov_pct) FILTER (isfinite(tov_pct)) AS tov_pct,
avg(drtg) FILTER (isfinite(drtg)) AS drtg,
avg(pace) FILTER (isfinite(pace)) AS pace,
sum(ft) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (ft IS NOT NULL), 0) AS ft_per_fga
