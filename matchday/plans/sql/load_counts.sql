-- Documents received per feed, and per requested team for players, each valid call counted once;
-- a squads call counts only its first document.
with calls as (
    select distinct 'fixtures' as feed, poll_id, cast(null as integer) as team_id, body from fixture_calls
    union all
    select distinct 'standings', poll_id, cast(null as integer), body from standing_calls
    union all
    select distinct 'squads', poll_id, team_id, body from squad_calls
    union all
    select distinct 'players', poll_id, team_id, body from player_calls
),
valid as (
    select feed, poll_id, team_id, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
      and json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
),
checked as (
    select feed, poll_id, team_id,
           coalesce(json_array_length(body, '$.response'), 0) as n,
           case feed
               when 'fixtures' then list_bool_or(list_transform(json_extract(body, '$.response[*]'),
                    lambda e: coalesce(json_type(e, '$.fixture.id'), 'NONE') not in ('UBIGINT', 'BIGINT')))
               when 'players' then list_bool_or(list_transform(json_extract(body, '$.response[*]'),
                    lambda e: coalesce(json_type(e, '$.player.id'), 'NONE') not in ('UBIGINT', 'BIGINT')))
               else false
           end as missing
    from valid
),
counted as (
    select feed, team_id, case when feed = 'squads' then least(n, 1) else n end as documents
    from checked where not coalesce(missing, false)
),
feeds as (
    select * from (values ('fixtures'), ('standings'), ('squads'), ('players')) t(feed)
)
select f.feed, cast(null as integer) as team_id, cast(coalesce(sum(c.documents), 0) as bigint) as documents
from feeds f left join counted c on c.feed = f.feed
group by f.feed
union all
select feed, team_id, cast(sum(documents) as bigint) from counted where feed = 'players' group by feed, team_id
