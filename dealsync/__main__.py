from dealsync.cli import main

raise SystemExit(main())
